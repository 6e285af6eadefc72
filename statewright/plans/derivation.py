"""Jobs that derive state and event lists from the log, without writing anything.

Each job takes a session and a folder of tables (``widget_events.parquet`` and friends)
plus its own parameters, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.functions.predicates import after, valid_events
from statewright.functions.timestamps import TimeLike, epoch_micros, ntz
from statewright.operators import derive
from statewright.operators.control import bookmark_value
from statewright.operators.timeline import state_over_time
from statewright.plans.common import tables
from statewright.spec import WIDGETS as S

STATE_VIEW = "widget_latest_state"


def widget_latest_state(spark: SparkSession, tables_dir: str, view_name: str = STATE_VIEW) -> DataFrame:
    """Each widget's latest trip, last event, arrival and departure, ties kept as one
    row per tied trip; published as a temporary view named ``view_name``."""
    state = derive.widget_state(tables(spark, tables_dir).events, ties="all")
    state.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def widget_latest_state_max_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latest-state row per widget, tied arrivals settled by the highest trip."""
    return derive.widget_state(tables(spark, tables_dir).events, ties="max_trip")


def trip_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per widget and trip: latest live arrival, latest live departure, latest event."""
    return derive.trip_state(tables(spark, tables_dir).events).select(
        S.entity, S.trip, S.arrival, S.departure, S.last_event
    )


def last_event_per_widget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest valid event time of any type per widget."""
    return derive.last_event_per_widget(tables(spark, tables_dir).events)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the latest valid event time, the bookmark a refresh can start from."""
    return derive.high_water_mark(tables(spark, tables_dir).events)


def widget_state_as_of(spark: SparkSession, tables_dir: str, as_of: TimeLike = "2025-03-24 06:00:00") -> DataFrame:
    """Widget state derived from only the rows that had reached the log by ``as_of``."""
    log = tables(spark, tables_dir).events.where(F.col(S.recorded) <= ntz(as_of))
    return derive.widget_state(log, ties="max_trip")


def latest_arrival_per_widget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with an arrival at its widget's latest live arrival time."""
    return derive.latest_arrivals(tables(spark, tables_dir).events)


def latest_departure_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest live departure of each widget trip."""
    return derive.latest_departures(tables(spark, tables_dir).events)


def uncancelled_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals no strictly later arrival cancellation of the same trip voids."""
    return derive.uncancelled(tables(spark, tables_dir).events, "arrival")


def uncancelled_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures no strictly later departure cancellation of the same trip voids."""
    return derive.uncancelled(tables(spark, tables_dir).events, "departure")


def cancelled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voided arrivals and departures, each with the first cancellation that voided it."""
    return derive.cancelled(tables(spark, tables_dir).events)


def tied_latest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widgets whose latest live arrival time is shared by arrivals of several trips."""
    return derive.tied_latest_arrivals(tables(spark, tables_dir).events)


def delete_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widgets with valid events but no live arrival, and whether they are stored: the
    rows a merge turns into deletes."""
    folder = tables(spark, tables_dir)
    markers = derive.widget_state(folder.events).where(F.col(S.arrival).isNull())
    stored = folder.state.select(S.entity).distinct().withColumn("stored", F.lit(True))
    return markers.join(stored, S.entity, "left").select(
        S.entity, S.last_event, F.coalesce(F.col("stored"), F.lit(False)).alias("stored")
    )


def departures_before_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widgets whose derived departure is earlier than their derived arrival."""
    state = derive.widget_state(tables(spark, tables_dir).events)
    return state.where(F.col(S.departure) < F.col(S.arrival)).select(
        S.entity, S.last_trip, S.arrival, S.departure
    )


def widget_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each widget's state as the log grew: what a report at any past time was
    based on.  A version holds from ``valid_from`` until before ``valid_to``."""
    history = state_over_time(tables(spark, tables_dir).events, S.recorded)
    return history.select(S.entity, F.col("moment").alias("valid_from"), F.col("until").alias("valid_to"), *S.state_values)


def widget_history(spark: SparkSession, tables_dir: str, widget_id: int = 1000777) -> DataFrame:
    """One widget's valid events, each arrival and departure marked live or cancelled.

    The widget filter reaches the Parquet scan, so only that widget's row groups are read
    where the log's layout allows."""
    log = tables(spark, tables_dir).events.where(F.col(S.entity) == F.lit(widget_id))
    events = derive.distinct_events(log)
    ty = F.col(S.event_type)
    cancels = (
        valid_events(log)
        .groupBy(S.trip)
        .agg(
            F.max(F.when(ty == S.cancel_arrive, F.col(S.event_time))).alias("_xa"),
            F.max(F.when(ty == S.cancel_leave, F.col(S.event_time))).alias("_xl"),
        )
    )
    t = F.col(S.event_time)
    live = (
        F.when(ty == S.arrive, F.col("_xa").isNull() | (t >= F.col("_xa")))
        .when(ty == S.leave, F.col("_xl").isNull() | (t >= F.col("_xl")))
        .otherwise(F.lit(None).cast("boolean"))
    )
    return events.join(cancels, S.trip, "left").select(
        S.event_type, S.trip, S.event_time, live.alias("live"), F.col(S.recorded).alias("first_recorded_at")
    )


def events_of_type(spark: SparkSession, tables_dir: str, event_type_id: int = 3) -> DataFrame:
    """All distinct valid events of one type as (widget, trip, time)."""
    log = tables(spark, tables_dir).events
    return (
        valid_events(log)
        .where(F.col(S.event_type) == F.lit(event_type_id))
        .select(S.entity, S.trip, S.event_time)
        .distinct()
    )


def events_since(
    spark: SparkSession, tables_dir: str, since: TimeLike = "2025-03-31 00:00:00", inclusive: bool = False
) -> DataFrame:
    """Distinct valid events dated after ``since`` (or at it, when inclusive)."""
    log = tables(spark, tables_dir).events
    return valid_events(log).where(after(S.event_time, ntz(since), inclusive)).select(*S.log_key).distinct()


def single_event_trips(spark: SparkSession, tables_dir: str, up_to: TimeLike | None = None) -> DataFrame:
    """Widget trips with exactly one distinct valid event (dated up to ``up_to``)."""
    log = tables(spark, tables_dir).events
    if up_to is not None:
        log = log.where(F.col(S.event_time) <= ntz(up_to))
    return derive.single_event_trips(log)


def dirty_widgets(spark: SparkSession, tables_dir: str, since: TimeLike = "2025-03-31 00:00:00") -> DataFrame:
    """Widgets with a valid event at or after ``since`` and how many distinct ones."""
    events = valid_events(tables(spark, tables_dir).events).where(F.col(S.event_time) >= ntz(since))
    return events.groupBy(S.entity).agg(
        F.count_distinct(S.event_type, S.trip, S.event_time).alias("events")
    )


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct events per event type in the raw log, with the lookup code."""
    folder = tables(spark, tables_dir)
    counts = folder.events.groupBy(S.event_type).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(S.entity, S.trip, S.event_time)).alias("events"),
    )
    codes = folder.event_types.select(S.event_type, "event_type_code")
    return counts.join(codes, S.event_type, "left").select(
        S.event_type, "event_type_code", "row_count", "events"
    )


def future_dated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows recorded before the time they claim, with the lead in microseconds."""
    log = tables(spark, tables_dir).events
    return log.where(
        F.col(S.event_time).isNotNull() & (F.col(S.event_time) > F.col(S.recorded))
    ).select(
        *S.log_columns,
        (epoch_micros(F.col(S.event_time)) - epoch_micros(F.col(S.recorded))).alias("lead_us"),
    )


def late_events_missed(spark: SparkSession, tables_dir: str, bookmark_key: str = "WidgetLastLoadDate") -> DataFrame:
    """Events logged after the stored bookmark but dated at or before it, whose widgets
    have nothing newer: a bookmarked refresh will not see them."""
    folder = tables(spark, tables_dir)
    bookmark = bookmark_value(folder.params, bookmark_key)
    events = derive.distinct_events(folder.events)
    if bookmark is None:
        return events.where(F.lit(False))
    b = ntz(bookmark)
    newer = valid_events(folder.events).where(F.col(S.event_time) > b).select(S.entity).distinct()
    return events.where((F.col(S.event_time) <= b) & (F.col(S.recorded) > b)).join(
        newer, S.entity, "left_anti"
    )
