"""Keep the stored state up to date: full reloads, merges and bookmarked refreshes.

Every strategy is the same merge fed with a different set of picked widgets:

* ``merge_picked(store, None)`` recomputes every widget (changed-rows or unconditional);
* ``merge_since`` picks widgets with a valid event dated after a time;
* ``refresh_checkpointed`` reads that time from the control table and advances it;
* a single widget or the refresh queue can be picked as well.

A picked widget is always recomputed from its whole history: one cancellation can
expose a trip of any age.  A narrow refresh of the store's own log reads only the
widget buckets of the picked keys (see ``BucketedLog``); the picked keys are then
semi-joined into those rows before aggregating, and adaptive execution broadcasts
them when they turn out small at run time.  Of the stored state, only the picked widgets'
buckets are read and written.

The whole history need not be the log: ``fold_and_refresh`` keeps a summary of every trip,
folds a delivered batch into it, and derives the batch's widgets from the summary alone.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from statewright.functions.predicates import any_differs, valid_events
from statewright.functions.timestamps import TimeLike, bookmark_text, ntz, to_datetime
from statewright.operators import derive, merge
from statewright.operators.control import INITIAL_LOAD, LAST_LOAD, bookmark_value, with_value
from statewright.sources import ingest
from statewright.sources.store import AUDIT_SCHEMA, SnapshotTable, WidgetStore
from statewright.spec import WIDGETS as S

logger = logging.getLogger(__name__)


@dataclass
class MergeOutcome:
    """What a merge did: every labelled row, the counts per action, and the state
    version it wrote (None when nothing was picked and nothing was written)."""

    rows: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    version: int | None = None

    @property
    def affected(self) -> int:
        return merge.affected(self.counts)


def _write_merge(store: WidgetStore, rows: DataFrame, token: str | None = None) -> MergeOutcome:
    """Write the labelled rows as the new state snapshot (readers skip the deletes);
    the action counts are observed during that same write instead of in a separate
    pass, and the returned rows are read back from it rather than recomputed."""
    observation = Observation("merge_actions")
    version = store.state.write(rows.observe(observation, *merge.count_columns()), token=token)
    counts = {k: int(v) for k, v in observation.get.items()}
    return _reported(MergeOutcome(store.state.labelled(), counts, version))


def _write_buckets(store: WidgetStore, rows: DataFrame, buckets: list[int] | None, token: str | None = None) -> MergeOutcome:
    """Like ``_write_merge`` for labelled rows that make up the given buckets of the state (None:
    all).  The other buckets' files stay as they are, and their rows count as kept."""
    merge_id = uuid.uuid4().hex
    version = store.state.replace(rows.withColumn("merge_id", F.lit(merge_id)), token=token)
    # A bucket that held nothing but deleted rows, and still does, has those of an earlier merge.
    own = store.state.rows(buckets).where(F.col("merge_id") == merge_id).drop("merge_id")
    merged = own if buckets is None else own.unionByName(merge.all_keep(store.state.read(buckets, others=True)))
    return _reported(MergeOutcome(merged, merged.agg(*merge.count_columns()).first().asDict(), version))


def change_state(store: WidgetStore, target: DataFrame, source: DataFrame, merge_id: str) -> None:
    """Merge the derived rows ``source`` with the same widgets' stored rows ``target`` and write
    only those, as a change over the state that ``settle`` later gathers."""
    observation = Observation("merge_actions")
    rows = merge.classify(target, source).withColumn("merge_id", F.lit(merge_id))
    version = store.state.change(rows.observe(observation, *merge.count_columns()))
    counts = {k: int(v) for k, v in observation.get.items()}
    logger.info("merge affected %d rows in state version %d: %s", merge.affected(counts), version, counts)


def _reported(outcome: MergeOutcome) -> MergeOutcome:
    logger.info("merge affected %d rows: %s", outcome.affected, outcome.counts)
    return outcome


def _nothing_picked(store: WidgetStore) -> MergeOutcome:
    target = store.state.read()
    return MergeOutcome(merge.all_keep(target), {"keep": target.count()}, None)


def picked_log(log: DataFrame, picked: DataFrame | Column | None) -> DataFrame:
    """The log rows of picked widgets: all rows, rows matching a predicate, or rows
    whose widget is in a key table.

    The join leaves all rows of a widget in one task, and the aggregates after it would keep
    them there.  Dealing the rows out by trip as well spreads a busy widget."""
    if picked is None:
        return log
    if isinstance(picked, Column):
        return log.where(picked)
    return log.join(picked.select(S.entity), S.entity, "left_semi").repartition(S.entity, S.trip)


def split_target(target: DataFrame, picked: DataFrame | Column) -> tuple[DataFrame, DataFrame]:
    """Stored rows of picked widgets, and the rest.

    One left join flags picked rows, so the stored state is read once; the key set is
    broadcast by adaptive execution when small, and then the state is not shuffled."""
    if isinstance(picked, Column):
        return target.where(picked), target.where(~picked)
    keys = picked.select(S.entity).distinct().withColumn("_picked", F.lit(True))
    flagged = target.join(keys, S.entity, "left")
    chosen = F.col("_picked").isNotNull()
    return flagged.where(chosen).drop("_picked"), flagged.where(~chosen).drop("_picked")


def classify_picked(
    target: DataFrame, log: DataFrame, picked: DataFrame | Column | None = None, changed_only: bool = True
) -> DataFrame:
    """Merge rows for the picked widgets of ``log`` against ``target``, without writing;
    unpicked stored rows are labelled ``keep``."""
    if picked is None:
        return merge.classify(target, derive.widget_state(log), changed_only)
    return apply_derived(target, derive.widget_state(picked_log(log, picked)), picked, changed_only)


def apply_derived(target: DataFrame, source: DataFrame, picked: DataFrame | Column, changed_only: bool = True) -> DataFrame:
    """Merge rows for the picked widgets' derived state ``source`` against ``target``; unpicked
    stored rows are labelled ``keep`` and take no part in the outer join."""
    chosen, rest = split_target(target, picked)
    return merge.classify(chosen, source, changed_only).unionByName(merge.all_keep(rest))


def merge_picked(
    store: WidgetStore,
    picked: DataFrame | Column | None = None,
    changed_only: bool = True,
    log: DataFrame | None = None,
    token: str | None = None,
) -> MergeOutcome:
    """Recompute the picked widgets from their whole history and merge them into the
    stored state (tagged with ``token`` when given).  A key table replaces only its widgets'
    buckets of the state and, without an explicit ``log``, reads only those of the store's log."""
    if log is not None:
        events = log
    elif isinstance(picked, DataFrame):
        events = store.log.covering(picked)
    else:
        events = store.log.read()
    if not isinstance(picked, DataFrame):
        return _write_merge(store, classify_picked(store.state.read(), events, picked, changed_only), token)
    buckets = store.state.touched(picked)
    return _write_buckets(store, classify_picked(store.state.read(buckets), events, picked, changed_only), buckets, token)


def merge_widget(store: WidgetStore, widget_id: int) -> MergeOutcome:
    """Refresh one widget from its whole history.  The key is a plain predicate, so it
    reaches the Parquet scan, and of the store's own log and state only that widget's bucket
    is read and, of the state, rewritten."""
    key = F.col(S.entity) == F.lit(widget_id)
    one = store.spark.createDataFrame([(widget_id,)], f"{S.entity} long")
    buckets = store.state.touched(one)
    return _write_buckets(store, classify_picked(store.state.read(buckets), store.log.covering(one), key), buckets)


def refresh_full(store: WidgetStore, log: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Replace the stored state with every widget that has a live arrival.

    Returns the new state as written and the number of rows written."""
    events = store.log.read() if log is None else log
    observation = Observation("rows_written")
    fresh = derive.widget_state(events).where(F.col(S.arrival).isNotNull())
    loaded = fresh.withColumn("action", F.lit("insert"))
    store.state.write(loaded.observe(observation, F.count("*").alias("rows")))
    written = int(observation.get["rows"])
    logger.info("full refresh wrote %d rows", written)
    return store.state.read(), written


def widgets_after(log: DataFrame, since: TimeLike, inclusive: bool = False) -> DataFrame:
    """Distinct widgets with a valid event dated after ``since`` (or at it, inclusive).
    The time filter reaches the Parquet scan."""
    bound = ntz(since)
    t = F.col(S.event_time)
    return valid_events(log).where(t >= bound if inclusive else t > bound).select(S.entity).distinct()


def merge_since(
    store: WidgetStore, since: TimeLike | None, log: DataFrame | None = None
) -> MergeOutcome:
    """Merge only widgets with a valid event strictly after ``since``, each recomputed
    from its whole history; with ``since`` None nothing is picked.  When no widget is
    picked the stored state is left as it is."""
    if since is None:
        return _nothing_picked(store)
    keys = written_keys(store, widgets_after(store.log.read() if log is None else log, since))
    if keys.isEmpty():
        return _nothing_picked(store)
    return merge_picked(store, keys, log=log)


def written_keys(store: WidgetStore, keys: DataFrame) -> DataFrame:
    """``keys`` written once.  A refresh uses them several times, and Spark can split a busy
    widget's rows in a join only if the other side is not an aggregate of its own."""
    return _written(store, keys)


def _written(store: WidgetStore, df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the store and read back."""
    path = f"{store.root}/_steps/{uuid.uuid4().hex[:16]}"
    df.write.parquet(path)
    return store.spark.read.schema(df.schema).parquet(path)


def merge_since_by_day(store: WidgetStore, since: TimeLike, log: DataFrame) -> tuple[MergeOutcome, int, int]:
    """``merge_since`` over a log partitioned by ``event_day``.

    Only the partitions from the day of ``since`` on are searched for widgets to pick.
    Their recomputation needs their whole history, so when any are picked every day is
    read.  Returns the outcome, the number of days searched and the number read."""
    day = F.col("event_day")
    recent = day >= F.lit(to_datetime(since).date())
    days = log.select(day).distinct().agg(F.count_if(recent), F.count(day)).first()
    keys = written_keys(store, widgets_after(log.where(recent), since))
    if keys.isEmpty():
        return _nothing_picked(store), days[0], days[0]
    return merge_picked(store, keys, log=log), days[0], days[1]


def load_and_refresh(
    store: WidgetStore, batch: DataFrame, event_types: DataFrame, rejected: SnapshotTable, token: str | None = None
) -> tuple[DataFrame, MergeOutcome]:
    """Append the entries of a delivered batch that the log lacks, then refresh the widgets
    they belong to, however old the entries are.  Invalid rows go to ``rejected``.

    Returns the merge rows with ``new_events``, each widget's number of appended entries,
    and the outcome.  After a stop between the append and the refresh, a rerun under the
    same ``token`` finds the entries appended before and refreshes their widgets."""
    loaded = [c.version for c in store.log.commits() if token and c.token == token]
    if loaded:
        appended = store.log.read_commit(loaded[0])
    else:
        appended = ingest.append_batch(batch, event_types, store.log, rejected, token)
    per_widget = appended.groupBy(S.entity).agg(F.count("*").alias("new_events"))
    outcome = merge_picked(store, per_widget)
    logger.info("appended %d entries", appended.count())
    rows = outcome.rows.join(per_widget, S.entity, "left")
    return rows.withColumn("new_events", F.coalesce("new_events", F.lit(0))), outcome


def fold_trips(store: WidgetStore, maxima: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Combine the latest times per trip in ``maxima`` with the store's trip summary, replacing
    only the buckets of their widgets.  Folding the same times again changes nothing.

    Returns the whole summary with ``changed``, true for trips that now have another time,
    and the widgets of ``maxima``, once for each of their trips."""
    fresh = _written(store, maxima)
    buckets = store.trips.touched(fresh)
    stored = store.trips.rows(buckets).drop("changed").withColumn("_stored", F.lit(True))
    both = stored.unionByName(fresh.withColumn("_stored", F.lit(False)))
    now = [F.max(c).alias(c) for c in derive.MAXIMA]
    before = [F.max(F.when(F.col("_stored"), F.col(c))).alias(f"_{c}") for c in derive.MAXIMA]
    changed = any_differs([(F.col(c), F.col(f"_{c}")) for c in derive.MAXIMA])
    store.trips.replace(both.groupBy(S.entity, S.trip).agg(*now, *before).withColumn("changed", changed))
    others = store.trips.rows(buckets, others=True).withColumn("changed", F.lit(False))
    return store.trips.rows(buckets).unionByName(others), fresh.select(S.entity)


def fold_and_refresh(store: WidgetStore, maxima: DataFrame) -> tuple[DataFrame, MergeOutcome]:
    """Fold a batch's latest times per trip into the trip summary, then derive the batch's
    widgets from the summary alone and merge them into the state.

    No log is read, so the cost follows the batch and its buckets of the two tables.  Old,
    late and repeated events need no special care.  After a stop at any point the same batch
    can be applied again.  Returns the summary as ``fold_trips`` does, and the outcome."""
    summary, picked = fold_trips(store, maxima)
    trips = store.trips.rows(store.trips.touched(picked))
    # Combined per widget first, a busy widget's trips never meet in one task of the join.
    derived = derive.widget_state_from_trips(derive.trip_state_from_maxima(trips))
    source = derived.join(picked, S.entity, "left_semi")
    buckets = store.state.touched(picked)
    # The other widgets' rows are written again with their buckets, so the merge keeps them itself.
    return summary, _write_buckets(store, merge.classify(store.state.read(buckets), source), buckets)


def advance_bookmark(store: WidgetStore, now: TimeLike, key: str = LAST_LOAD) -> None:
    """Store ``now`` as the next bookmark; called only after the state write."""
    store.params.write(with_value(store.params.read(), key, bookmark_text(now)))


def record_run(
    store: WidgetStore, now: TimeLike, bookmark_key: str, since: dt.datetime | None, outcome: MergeOutcome
) -> None:
    """Append one row to the store's refresh audit: the run's start, the bookmark it
    read, the state version it wrote and its rows per action.  The counts were
    observed during the state write, so this is a one-row write."""
    counts = outcome.counts
    per_action = [int(counts.get(a, 0) or 0) for a in merge.ACTIONS]
    row = (to_datetime(now), bookmark_key, since, outcome.version, *per_action, outcome.affected)
    store.audit.append(store.spark.createDataFrame([row], AUDIT_SCHEMA))


def refresh_checkpointed(
    store: WidgetStore,
    now: TimeLike,
    bookmark_key: str = LAST_LOAD,
    log: DataFrame | None = None,
    audit: bool = False,
) -> MergeOutcome:
    """Scheduled refresh: merge widgets with events after the stored bookmark, then
    store the run's start ``now`` as the next bookmark; with ``audit``, then append
    the run to the store's refresh audit.

    The bookmark compares event time, so an event logged late but dated at or before
    it is only seen once its widget has a newer event.  A stop between the state write
    and the bookmark write is harmless: the rerun recomputes the same widgets to the
    same values (and, audited, is recorded as a run of its own)."""
    since = bookmark_value(store.params.read(), bookmark_key)
    outcome = merge_since(store, since, log)
    advance_bookmark(store, now)
    if audit:
        record_run(store, now, bookmark_key, since, outcome)
    return outcome


def refresh_checkpointed_initial(store: WidgetStore, now: TimeLike) -> MergeOutcome:
    """First scheduled run, from the initial bookmark (which picks every widget)."""
    return refresh_checkpointed(store, now, bookmark_key=INITIAL_LOAD)


def close_single_event_trips(store: WidgetStore, now: TimeLike, n: int = 50) -> tuple[DataFrame, MergeOutcome]:
    """Append a departure stamped ``now`` for up to ``n`` trips with a single event,
    then run the bookmarked refresh over the grown log.

    Trips are chosen in (widget, trip) order; ordering with a limit keeps only ``n``
    rows per partition before the final pick."""
    singles = derive.single_event_trips(store.log.read())
    stamp = ntz(now)
    departures = singles.orderBy(S.entity, S.trip).limit(n).select(
        S.entity,
        F.lit(S.leave).cast("smallint").alias(S.event_type),
        S.trip,
        stamp.alias(S.event_time),
        stamp.alias(S.recorded),
    )
    version = store.log.append(departures)
    appended = store.log.read_commit(version).select(S.entity, S.trip, S.event_type, S.event_time)
    return appended, refresh_checkpointed(store, now)


def replay_daily(store: WidgetStore, log: DataFrame, days: list[TimeLike], audit: bool = False) -> DataFrame:
    """Run the bookmarked refresh once per midnight in ``days``, each time over the log
    as it stood then (rows recorded by that time), audited when asked.  Returns the
    final stored state."""
    for now in days:
        visible = log.where(F.col(S.recorded) <= ntz(now))
        refresh_checkpointed(store, now, log=visible, audit=audit)
    return store.state.read()


def midnights(first: TimeLike, last: TimeLike) -> list[dt.datetime]:
    """Every midnight from ``first`` to ``last`` inclusive."""
    start, end = to_datetime(first), to_datetime(last)
    out, day = [], dt.datetime(start.year, start.month, start.day)
    while day <= end:
        out.append(day)
        day += dt.timedelta(days=1)
    return out

