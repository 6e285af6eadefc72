"""Structured Streaming jobs over event files as they arrive.

Old trips can matter again at any time (one cancellation can expose a trip of any
age), so no watermark could ever evict state safely.  What matters of a trip is only the
latest time of each event type.  The store's trip summary keeps these four times per trip, and
it is the streams' only state: the same times in a streaming aggregation would be held twice,
all of them in the executors' memory.

``foreachBatch`` reduces each micro-batch to its trips' latest times, folds them into the
summary and derives their widgets from it.  No event is read twice.

``foreachBatch`` delivers a batch at least once: after a stop, the last batch can be
replayed.  Folding latest times again changes nothing; other writes made for a batch are
tagged with its batch id and skipped when already committed.  So a replay neither loses nor
double-applies a batch; Spark's checkpoint then records the batch as done.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statewright.functions.predicates import valid_events
from statewright.functions.timestamps import TimeLike, ntz
from statewright.operators import derive
from statewright.plans import refresh
from statewright.plans.occupancy import is_onsite
from statewright.plans.refresh import MergeOutcome
from statewright.sources import ingest
from statewright.sources.store import SnapshotTable, WidgetStore
from statewright.sources.tables import EVENT_SCHEMA
from statewright.spec import WIDGETS as S

COUNT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), False), T.StructField("onsite", T.LongType(), False)]
)


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Event files under ``source`` (a folder or glob) as a stream, with the declared
    schema; nothing is inferred."""
    reader = spark.readStream.schema(EVENT_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source)


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job records its progress, and how it is triggered."""

    checkpoint: str
    files_per_batch: int | None = 1
    available_now: bool = True


def run_stream(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    handle: Callable[[DataFrame, int], None],
    name: str,
):
    """Run ``handle`` on the events of each micro-batch.  With ``available_now`` the call returns
    once every file present at the start has been processed; otherwise it returns the
    running query."""
    writer = (
        event_stream(spark, source, run.files_per_batch)
        .writeStream.queryName(name)
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(handle)
    )
    if run.available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def refresh_batch(store: WidgetStore, maxima: DataFrame) -> MergeOutcome:
    """Apply one micro-batch: fold its trips' latest times into the store's trip summary and
    merge the widgets they belong to into the state."""
    return refresh.fold_and_refresh(store, maxima)[1]


def stream_refresh(spark: SparkSession, source: str, store: WidgetStore, run: StreamRun) -> DataFrame:
    """Keep ``store``'s state current as event files arrive under ``source``; returns
    the stored state once the available files are processed."""
    run_stream(spark, source, run, lambda df, _: refresh_batch(store, derive.trip_maxima(df)), "stream_refresh")
    return store.state.read()


def stream_onsite_count(spark: SparkSession, source: str, store: WidgetStore, counts: SnapshotTable, run: StreamRun) -> DataFrame:
    """Maintain the on-site count as events arrive: after each batch the refreshed
    state's on-site count is appended to ``counts`` as (batch_id, onsite).  Returns the
    latest count as one row."""

    def handle(df: DataFrame, batch_id: int) -> None:
        token = f"batch={batch_id}"
        refresh_batch(store, derive.trip_maxima(df))
        if counts.has_token(token):
            return
        onsite = store.state.read().where(is_onsite()).count()
        row = spark.createDataFrame([(batch_id, onsite)], COUNT_SCHEMA)
        counts.append(row, token=token)

    run_stream(spark, source, run, handle, "stream_onsite_count")
    latest = counts.read().agg(F.max_by("onsite", "batch_id").alias("onsite"))
    return latest.select(F.coalesce(F.col("onsite"), F.lit(0)).cast("bigint").alias("onsite"))


def stream_queue_populate(
    spark: SparkSession, source: str, store: WidgetStore, start: TimeLike, run: StreamRun
) -> DataFrame:
    """Keep the refresh queue filled as events arrive: each batch queues the widgets
    with a valid event at or after ``start`` that are not queued yet.  Returns the
    queue, with ``newly_added`` true for widgets added by the stream."""
    bound = ntz(start)

    def handle(df: DataFrame, batch_id: int) -> None:
        token = f"batch={batch_id}"
        if store.queue.has_token(token):
            return
        touched = valid_events(df).where(F.col(S.event_time) >= bound).select(S.entity).distinct()
        fresh = touched.join(store.queue.read(), S.entity, "left_anti")
        store.queue.append(fresh, token=token)

    run_stream(spark, source, run, handle, "stream_queue_populate")
    # The stream's own writes carry batch tokens, those of earlier runs included.
    own = [c.version for c in store.queue.commits() if (c.token or "").startswith("batch=")]
    initial_version = min(own) - 1 if own else store.queue.version()
    initial = store.queue.read(initial_version).select(S.entity, F.lit(False).alias("newly_added"))
    final = store.queue.read().select(S.entity)
    added = final.join(initial.select(S.entity), S.entity, "left_anti").select(
        S.entity, F.lit(True).alias("newly_added")
    )
    return initial.unionByName(added)


def stream_validate_events(
    spark: SparkSession, source: str, event_types: DataFrame, log: SnapshotTable, rejected: SnapshotTable, run: StreamRun
) -> DataFrame:
    """Validate event files as they arrive: bad rows go to ``rejected``, entries the log
    lacks are appended to ``log``.  Returns the log."""

    def handle(df: DataFrame, batch_id: int) -> None:
        token = f"batch={batch_id}"
        if log.has_token(token):
            return
        ingest.append_batch(df, event_types, log, rejected, token=token)

    run_stream(spark, source, run, handle, "stream_validate_events")
    return log.read()
