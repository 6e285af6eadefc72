"""Jobs that bring the stored state up to date, over a folder of tables.

Each job opens a new store seeded with the folder's tables (nothing is copied and the
inputs are never written), runs one refresh strategy from ``plans.refresh``, and
returns the merge rows: every stored or derived widget with the action taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.functions.timestamps import TimeLike
from statewright.operators import derive, merge
from statewright.plans import refresh
from statewright.plans.common import open_store, tables
from statewright.plans.ingest import layout_event_log

DEFAULT_NOW = "2025-04-01 00:00:00"
DEFAULT_SINCE = "2025-03-24 06:00:00"


def refresh_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored state with every widget that has a live arrival."""
    state, _ = refresh.refresh_full(open_store(spark, tables_dir, "refresh-full"))
    return state


def merge_unconditional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole derived state, updating every matched widget."""
    return refresh.merge_picked(open_store(spark, tables_dir, "merge-all"), None, changed_only=False).rows


def merge_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole derived state, touching only widgets whose values changed."""
    return refresh.merge_picked(open_store(spark, tables_dir, "merge-changed"), None).rows


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a changed-rows merge of the whole log would do, counted by action."""
    folder = tables(spark, tables_dir)
    return merge.counts_table(refresh.classify_picked(folder.state, folder.events))


def merge_since(spark: SparkSession, tables_dir: str, since: TimeLike = DEFAULT_SINCE) -> DataFrame:
    """Merge only widgets with a valid event strictly after ``since``."""
    return refresh.merge_since(open_store(spark, tables_dir, "merge-since"), since).rows


def merge_since_pruned(spark: SparkSession, tables_dir: str, since: TimeLike = DEFAULT_SINCE) -> DataFrame:
    """The time-filtered merge over the log laid out by event day, with the number of days
    searched for widgets to refresh and the number read in all, on every row."""
    store = open_store(spark, tables_dir, "merge-since-pruned")
    outcome, searched, read = refresh.merge_since_by_day(store, since, layout_event_log(spark, tables_dir))
    return outcome.rows.select("*", F.lit(searched).cast("int").alias("days_searched"), F.lit(read).cast("int").alias("days_read"))


def merge_since_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-filtered merge bounded by the log's own latest event: picks nothing, and
    the time filter lets Parquet statistics skip every row group."""
    store = open_store(spark, tables_dir, "merge-hwm")
    bound = derive.high_water_mark(store.log.read()).collect()[0][0]
    return refresh.merge_since(store, bound).rows


def merge_key(spark: SparkSession, tables_dir: str, widget_id: int = 1000777) -> DataFrame:
    """Refresh one widget from its whole history; the key filter reaches the scan."""
    return refresh.merge_widget(open_store(spark, tables_dir, "merge-key"), widget_id).rows


def refresh_checkpointed(spark: SparkSession, tables_dir: str, now: TimeLike = DEFAULT_NOW) -> DataFrame:
    """Bookmarked refresh: merge widgets with events after the stored bookmark, then
    move the bookmark to ``now``."""
    return refresh.refresh_checkpointed(open_store(spark, tables_dir, "refresh-bookmark"), now).rows


def refresh_checkpointed_initial(spark: SparkSession, tables_dir: str, now: TimeLike = DEFAULT_NOW) -> DataFrame:
    """First bookmarked run from the initial bookmark, which picks every widget."""
    return refresh.refresh_checkpointed_initial(open_store(spark, tables_dir, "refresh-initial"), now).rows


def close_single_event_trips(
    spark: SparkSession, tables_dir: str, now: TimeLike = DEFAULT_NOW, n: int = 50
) -> DataFrame:
    """Append departures for up to ``n`` single-event trips, then run the bookmarked
    refresh; returns the appended departures."""
    appended, _ = refresh.close_single_event_trips(open_store(spark, tables_dir, "close-trips"), now, n)
    return appended


def replay_daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    first: TimeLike = "2025-03-25 00:00:00",
    last: TimeLike = DEFAULT_NOW,
) -> DataFrame:
    """Replay the bookmarked refresh at each midnight from ``first`` to ``last`` over
    the log as it stood then; returns the final stored state."""
    store = open_store(spark, tables_dir, "replay-daily")
    return refresh.replay_daily(store, store.log.read(), refresh.midnights(first, last))


def refresh_audit_log(
    spark: SparkSession,
    tables_dir: str,
    first: TimeLike = "2025-03-25 00:00:00",
    last: TimeLike = DEFAULT_NOW,
) -> DataFrame:
    """Replay the scheduled refresh at each midnight from ``first`` to ``last`` and
    return its audit: one row per run with the run time, the bookmark it started from,
    the state version written and the rows per merge action."""
    store = open_store(spark, tables_dir, "refresh-audit")
    refresh.replay_daily(store, store.log.read(), refresh.midnights(first, last), audit=True)
    return store.audit.read()
