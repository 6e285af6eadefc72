"""Tables kept as immutable snapshots, so a refresh never overwrites what it reads.

Parquet cannot update rows in place, and Spark cannot overwrite a table it is reading.
Each write therefore goes to a new folder, and only after that write has succeeded is a
row appended to the table's small commit log naming it.  Readers use the newest
committed snapshot plus any appended parts committed after it; a failed or interrupted
write leaves an uncommitted folder that nobody reads.  One writer per table is assumed.

A table can also start from an existing folder, which becomes its first snapshot
without being copied: durably with ``seed``, or as a ``base`` given when the table is
opened, which costs no write at all.

The stored state keeps, in each snapshot, the merge action that produced each row,
deleted rows included.  The merge result is thus read back from the one write that
stores it, and readers of the state simply skip the deleted rows.  A merge of picked widgets
replaces only their hash buckets (``BucketedTable``).

A long run of small steps need not rewrite a table at each: ``change`` and ``remove`` commit
only the rows that a step touches, and readers put them over the older rows.  ``settle``
gathers them in one new snapshot at the end.

The log the store keeps is partitioned by a hash bucket of the widget (``BucketedLog``),
so refreshing a few widgets reads the folders of their buckets, not the whole log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statewright.functions.buckets import BUCKET, bucket_of
from statewright.sources.tables import EVENT_SCHEMA, PARAMS_SCHEMA, QUEUE_SCHEMA, STATE_SCHEMA, TRIP_SCHEMA
from statewright.spec import WIDGETS, EventLogSpec

# Buckets of a store's log.  A refresh of k widgets reads about min(k, 64)/64 of the
# appended log; more buckets prune finer but write more, smaller files per append.
DEFAULT_LOG_BUCKETS = 16

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("token", T.StringType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)


# Commits that apply to the older rows of the widgets they hold.
OVERLAYS = ("change", "remove")


@dataclass(frozen=True)
class Commit:
    version: int
    kind: str
    location: str
    token: str | None


class SnapshotTable:
    """A table made of committed snapshot folders and appended parts."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.base = base
        self._commit_path = f"{self.root}/_commits"
        self._known: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        """All commits, oldest first.  One small row per write, read once per object
        and then kept up to date by this object's own writes (one writer per table)."""
        if self._known is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_path).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            found = [Commit(*c) for c in sorted((r.version, r.kind, r.location, r.token) for r in rows)]
            self._base_recorded = any(c.version == 0 for c in found)
            start = [Commit(0, "snapshot", self.base, None)] if self.base and not self._base_recorded else []
            self._known = start + found
        return list(self._known)

    def version(self) -> int:
        """Newest committed version, -1 for a table never written."""
        commits = self.commits()
        return commits[-1].version if commits else -1

    def has_token(self, token: str) -> bool:
        """True when a write tagged with ``token`` was committed (for idempotent replays)."""
        return any(c.token == token for c in self.commits())

    def _parts(self, version: int | None = None) -> list[Commit]:
        """The newest snapshot up to ``version`` and the commits after it."""
        commits = [c for c in self.commits() if version is None or c.version <= version]
        start = max((i for i, c in enumerate(commits) if c.kind == "snapshot"), default=0)
        return commits[start:]

    def locations(self, version: int | None = None) -> list[str]:
        """Folders that make up the table at ``version`` (default: newest)."""
        return [c.location for c in self._parts(version)]

    def unsettled(self) -> bool:
        """True if changes or removals lie over the newest snapshot."""
        return any(c.kind in OVERLAYS for c in self._parts())

    def read_commit(self, version: int) -> DataFrame:
        """Only the folder written by commit ``version``, such as one appended part."""
        location = next(c.location for c in self.commits() if c.version == version)
        return self.spark.read.schema(self.schema).parquet(location)

    def read(self, version: int | None = None) -> DataFrame:
        rows = None
        # Neighbouring commits of a kind are one scan, however many there are.
        for overlay, commits in groupby(self._parts(version), lambda c: c.kind if c.kind in OVERLAYS else None):
            part = self.spark.read.schema(self.schema).parquet(*[c.location for c in commits])
            part = part.select(*self.schema.fieldNames())
            if overlay and rows is not None:
                rows = rows.join(part.select(WIDGETS.entity), WIDGETS.entity, "left_anti")
            if overlay != "remove":
                rows = part if rows is None else rows.unionByName(part)
        return self.spark.createDataFrame([], self.schema) if rows is None else rows

    def covering(self, keys: DataFrame) -> DataFrame:
        """Rows that may belong to the widgets in ``keys``.  Without a layout to prune
        by, that is the whole table; callers still join on the keys."""
        return self.read()

    def _commit(self, kind: str, location: str, token: str | None) -> int:
        version = self.version() + 1
        rows = [(version, kind, location, token)]
        if version > 0 and not self._base_recorded:  # so that the table can be opened without its base
            rows.insert(0, (0, "snapshot", self.base, None))
        self._base_recorded = True
        # Constants make a much shorter job than local rows, which counts where steps are small.
        columns = ", ".join(f"CAST(:{f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in COMMIT_SCHEMA)
        now = str(dt.datetime.now())
        records = [self.spark.sql(f"SELECT {columns}", dict(zip(COMMIT_SCHEMA.names, (*row, now)))) for row in rows]
        reduce(DataFrame.unionByName, records).coalesce(1).write.mode("append").parquet(self._commit_path)
        self._known = self.commits() + [Commit(version, kind, location, token)]
        return version

    def seed(self, location: str) -> int:
        """Commit an existing folder as a snapshot, without copying it."""
        return self._commit("snapshot", location, None)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        token: str | None,
        partition_by: list[str] | None,
        sort_within: list[str] | None,
    ) -> int:
        location = f"{self.root}/{kind}-{uuid.uuid4().hex[:16]}"
        data = df.select(*[f.name for f in self.schema.fields])
        if sort_within:
            data = data.sortWithinPartitions(*sort_within)
        writer = data.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return self._commit(kind, location, token)

    def write(
        self,
        df: DataFrame,
        token: str | None = None,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
    ) -> int:
        """Write ``df`` as the new snapshot; returns its version once committed."""
        return self._write(df, "snapshot", token, partition_by, sort_within)

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Add ``df``'s rows as a new part, leaving existing parts untouched."""
        return self._write(df, "append", token, None, None)

    def change(self, df: DataFrame, token: str | None = None) -> int:
        """Put ``df``'s rows in the place of all rows of their widgets, writing only ``df``.
        Between two calls of ``settle`` a widget is changed once at most."""
        return self._write(df, "change", token, None, None)

    def remove(self, location: str, token: str | None = None) -> int:
        """Remove the rows of the widgets in the Parquet files at ``location``, writing no rows."""
        return self._commit("remove", location, token)

    def settle(self) -> None:
        """Write the table as one new snapshot if changes or removals lie over the last one."""
        if self.unsettled():
            self.write(self.read())


class BucketedLog(SnapshotTable):
    """An event log whose every write is partitioned by a hash bucket of the widget.

    Each write goes to ``data/part=<id>/widget_bucket=<b>/`` under the table's root and
    is committed like any other; all committed parts are read as one scan with ``data``
    as the partition base, so a filter on the bucket prunes folders in every part.  A
    base folder from elsewhere is not partitioned and is read whole beside them.
    ``compact`` rewrites the parts as one snapshot once appends pile up."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        buckets: int = DEFAULT_LOG_BUCKETS,
        spec: EventLogSpec = WIDGETS,
    ):
        super().__init__(spark, root, EVENT_SCHEMA, base)
        self.buckets = buckets
        self.spec = spec
        self._data = f"{self.root}/data"
        self._stored = T.StructType(
            EVENT_SCHEMA.fields
            + [T.StructField("part", T.StringType(), True), T.StructField(BUCKET, T.IntegerType(), True)]
        )

    def _own(self, location: str) -> bool:
        """True for a part written by this table (laid out as ``data/part=<id>``)."""
        return location.startswith(f"{self._data}/part=")

    def _scan(self, locations: list[str], buckets: list[int] | None) -> DataFrame:
        columns = self.schema.fieldNames()
        frames = []
        foreign = [p for p in locations if not self._own(p)]
        if foreign:
            frames.append(self.spark.read.schema(self.schema).parquet(*foreign).select(*columns))
        own = [p for p in locations if self._own(p)]
        if own:
            parts = self.spark.read.option("basePath", self._data).schema(self._stored).parquet(*own)
            if buckets is not None:
                parts = parts.where(F.col(BUCKET).isin(buckets))
            frames.append(parts.select(*columns))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        return reduce(DataFrame.unionByName, frames)

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The log at ``version``, or only the given buckets of its own parts."""
        return self._scan(self.locations(version), buckets)

    def read_commit(self, version: int) -> DataFrame:
        location = next(c.location for c in self.commits() if c.version == version)
        return self._scan([location], None)

    def bucket_ids(self, keys: DataFrame) -> list[int]:
        """Buckets of the widgets in ``keys``: at most ``buckets`` values, so bringing
        them to the driver is bounded whatever the number of keys."""
        ids = keys.select(bucket_of(F.col(self.spec.entity), self.buckets).alias(BUCKET)).distinct()
        return sorted(r[0] for r in ids.collect() if r[0] is not None)

    def covering(self, keys: DataFrame) -> DataFrame:
        """The log's rows in the buckets of ``keys``' widgets, a superset of their rows
        that reads only those bucket folders of this table's own parts."""
        if not any(self._own(p) for p in self.locations()):
            return self.read()
        return self.read(buckets=self.bucket_ids(keys))

    def _write(self, df, kind, token, partition_by, sort_within) -> int:
        location = f"{self._data}/part={kind}-{uuid.uuid4().hex[:16]}"
        spec = self.spec
        data = df.select(*self.schema.fieldNames()).withColumn(
            BUCKET, bucket_of(F.col(spec.entity), self.buckets)
        )
        data.sortWithinPartitions(BUCKET, spec.entity, spec.event_time).write.mode("errorifexists").partitionBy(
            BUCKET
        ).parquet(location)
        return self._commit(kind, location, token)

    def compact(self, token: str | None = None) -> int:
        """Rewrite the whole log as one snapshot.  Range partitioning on (bucket, widget,
        time) spreads a widget holding a large share of the rows over several write
        tasks, and each bucket folder gets few files ordered by widget."""
        spec = self.spec
        current = self.read().withColumn(BUCKET, bucket_of(F.col(spec.entity), self.buckets))
        ranged = current.repartitionByRange(BUCKET, spec.entity, spec.event_time).drop(BUCKET)
        return self.write(ranged, token=token)


# One row per audited refresh: when it ran, the bookmark it started from, the state
# version it wrote, and its rows per merge action.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.TimestampNTZType(), False),
        T.StructField("bookmark_key", T.StringType(), False),
        T.StructField("since", T.TimestampNTZType(), True),
        T.StructField("state_version", T.LongType(), True),
    ]
    + [T.StructField(a, T.LongType(), False) for a in ("inserted", "updated", "unchanged", "deleted", "kept", "affected")]
)


class BucketedTable(SnapshotTable):
    """A table of one or more rows per widget whose buckets can be replaced one by one.

    ``replace`` writes a Parquet table partitioned by the widget's hash bucket, and from then
    on overwrites only the partitions that it gets rows for, by Spark's dynamic partition
    overwrite; the files of all others stay.  A partition changes at once, after the whole
    job has succeeded.  A DataFrame read before a ``replace`` must be used before it."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, base: str | None = None, buckets: int = DEFAULT_LOG_BUCKETS):
        super().__init__(spark, root, schema, base)
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.coalesce(bucket_of(F.col(WIDGETS.entity), self.buckets), F.lit(-1))

    def laid_out(self) -> bool:
        """True if the table is a snapshot partitioned by bucket, with nothing over it."""
        return not self.unsettled() and any(path.startswith(f"{self.root}/buckets-") for path in self.locations())

    def touched(self, keys: DataFrame) -> list[int] | None:
        """The buckets of the widgets in ``keys``, at most ``buckets``; None, meaning every
        bucket, while the table is not laid out."""
        if not self.laid_out():
            return None
        return sorted(r[0] for r in keys.select(self._bucket()).distinct().collect())

    def rows(self, buckets: list[int] | None = None, others: bool = False) -> DataFrame:
        """The rows of the given buckets, or of all ``others``; None stands for every bucket."""
        if not self.laid_out():
            everything = SnapshotTable.read(self)
            return everything.where(F.lit(False)) if others else everything
        stored = T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType(), True)])
        table = self.spark.read.schema(stored).parquet(*self.locations())
        if buckets is not None:
            chosen = F.col(BUCKET).isin(buckets)
            table = table.where(~chosen if others else chosen)
        elif others:
            table = table.where(F.lit(False))
        return table.select(*self.schema.fieldNames())

    def replace(self, df: DataFrame, token: str | None = None) -> int:
        """Replace every bucket that ``df`` has rows of; ``df`` holds all rows of those buckets,
        and of every bucket while the table is not laid out."""
        location = self.locations()[-1] if self.laid_out() else f"{self.root}/buckets-{uuid.uuid4().hex[:16]}"
        data = df.select(*self.schema.fieldNames()).withColumn(BUCKET, self._bucket())
        # Rebalancing gathers small buckets in few tasks and splits large ones.
        writer = data.hint("rebalance", BUCKET).write.partitionBy(BUCKET).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(location)
        return self._commit("snapshot", location, token)

    def settle(self) -> None:
        if self.unsettled():
            self.replace(self.rows())


LABELLED_STATE_SCHEMA = T.StructType(
    STATE_SCHEMA.fields + [T.StructField("action", T.StringType(), True), T.StructField("merge_id", T.StringType(), True)]
)


class StateTable(BucketedTable):
    """The stored state, each row labelled with the merge action that produced it and, where
    single buckets were replaced, with the merge."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, buckets: int = DEFAULT_LOG_BUCKETS):
        super().__init__(spark, root, LABELLED_STATE_SCHEMA, base, buckets)

    def labelled(self) -> DataFrame:
        """Every row with its ``action``, deleted rows included (NULL for rows loaded from
        elsewhere)."""
        return self.rows().drop("merge_id")

    def read(self, buckets: list[int] | None = None, others: bool = False) -> DataFrame:
        """The state itself, of the given or all other buckets: rows not deleted, without the action."""
        action = F.col("action")
        current = self.rows(buckets, others).where(action.isNull() | (action != F.lit("delete")))
        return current.select(*STATE_SCHEMA.fieldNames())

    def _write(self, df, kind, token, partition_by, sort_within) -> int:
        for label in ("action", "merge_id"):
            if label not in df.columns:
                df = df.withColumn(label, F.lit(None).cast("string"))
        return super()._write(df, kind, token, partition_by, sort_within)


class WidgetStore:
    """The stored tables a refresh maintains: state, queue, control values, the log, and the
    summary of every trip.

    ``bases`` names existing folders the tables start from (keys ``state``, ``queue``,
    ``params``, ``log``); they are read, never written.  What the store writes to its
    log is partitioned into ``log_buckets`` widget buckets."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bases: dict[str, str] | None = None,
        log_buckets: int = DEFAULT_LOG_BUCKETS,
    ):
        bases = bases or {}
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = StateTable(spark, f"{self.root}/widget_state", bases.get("state"), log_buckets)
        self.trips = BucketedTable(spark, f"{self.root}/trip_summary", TRIP_SCHEMA, buckets=log_buckets)
        self.queue = SnapshotTable(spark, f"{self.root}/refresh_queue", QUEUE_SCHEMA, bases.get("queue"))
        self.params = SnapshotTable(spark, f"{self.root}/load_params", PARAMS_SCHEMA, bases.get("params"))
        self.log = BucketedLog(spark, f"{self.root}/widget_events", bases.get("log"), log_buckets)
        self.audit = SnapshotTable(spark, f"{self.root}/refresh_audit", AUDIT_SCHEMA)

    def seed(
        self,
        state: str | None = None,
        queue: str | None = None,
        params: str | None = None,
        log: str | None = None,
    ) -> "WidgetStore":
        """Start each named table from an existing folder."""
        for table, location in ((self.state, state), (self.queue, queue), (self.params, params), (self.log, log)):
            if location is not None:
                table.seed(location)
        return self
