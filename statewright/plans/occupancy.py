"""How many widgets are on site, from the stored state or from the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statewright.functions.predicates import in_range, valid_events
from statewright.functions.timestamps import TimeLike, epoch_micros, ntz
from statewright.operators import derive
from statewright.operators.timeline import state_over_time
from statewright.plans.common import tables
from statewright.session import new_workspace
from statewright.spec import WIDGETS as S


def is_onsite() -> Column:
    """A state row is on site when it has an arrival and no departure."""
    return F.col(S.arrival).isNotNull() & F.col(S.departure).isNull()


def onsite_widgets_of(log: DataFrame) -> DataFrame:
    """Widgets on site according to ``log``, ties settled by the highest trip."""
    return derive.widget_state(log).where(is_onsite()).select(S.entity, S.last_trip, S.arrival)


def onsite_count_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: stored rows without a departure."""
    state = tables(spark, tables_dir).state
    return state.agg(F.count_if(F.col(S.departure).isNull()).cast("bigint").alias("onsite"))


def onsite_count_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows of the derived state (ties kept) with an arrival and no departure."""
    live = derive.widget_state(tables(spark, tables_dir).events, ties="all")
    return live.agg(F.count_if(is_onsite()).cast("bigint").alias("onsite"))


def onsite_widgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The widgets on site now, with their trip and arrival, derived from the log."""
    return onsite_widgets_of(tables(spark, tables_dir).events)


def onsite_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and live on-site counts side by side, and their difference."""
    stored = onsite_count_stored(spark, tables_dir).select(
        F.col("onsite").alias("stored_onsite"), F.lit(0).cast("bigint").alias("live_onsite")
    )
    live = onsite_count_live(spark, tables_dir).select(
        F.lit(0).cast("bigint").alias("stored_onsite"), F.col("onsite").alias("live_onsite")
    )
    both = stored.unionByName(live).agg(
        F.sum("stored_onsite").alias("stored_onsite"), F.sum("live_onsite").alias("live_onsite")
    )
    return both.select(
        "stored_onsite", "live_onsite", (F.col("stored_onsite") - F.col("live_onsite")).alias("difference")
    )


def onsite_by_last_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip: stored widgets that last arrived on it, and how many are on site."""
    state = tables(spark, tables_dir).state
    return state.groupBy(S.last_trip).agg(
        F.count("*").alias("widgets"), F.count_if(F.col(S.departure).isNull()).alias("onsite")
    )


def arrivals_between(
    spark: SparkSession,
    tables_dir: str,
    range_start: TimeLike = "2025-03-01 00:00:00",
    range_end: TimeLike = "2025-03-08 00:00:00",
) -> DataFrame:
    """Stored widgets whose latest arrival is in ``[range_start, range_end)``."""
    state = tables(spark, tables_dir).state
    return state.where(in_range(S.arrival, ntz(range_start), ntz(range_end)))


def departures_between(
    spark: SparkSession,
    tables_dir: str,
    range_start: TimeLike = "2025-03-01 00:00:00",
    range_end: TimeLike = "2025-03-08 00:00:00",
) -> DataFrame:
    """Stored widgets whose recorded departure is in ``[range_start, range_end)``."""
    state = tables(spark, tables_dir).state
    return state.where(in_range(S.departure, ntz(range_start), ntz(range_end)))


def onsite_intervals_of(log: DataFrame) -> DataFrame:
    """Per widget and trip: the span ``[onsite_from, onsite_until)`` it spent on site
    as the log now describes it, from the trip's live arrival to its live departure
    (NULL while it has none).  Trips without a live arrival, or whose departure is not
    after the arrival, have no span and no row.  One combinable aggregate per trip."""
    trips = derive.trip_state(log)
    arrival, departure = F.col(S.arrival), F.col(S.departure)
    spans = trips.where(arrival.isNotNull() & (departure.isNull() | (departure > arrival)))
    return spans.select(
        S.entity,
        S.trip,
        arrival.alias("onsite_from"),
        departure.alias("onsite_until"),
        departure.isNull().alias("still_onsite"),
    )


def onsite_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every on-site span of every widget and trip, derived from the log."""
    return onsite_intervals_of(tables(spark, tables_dir).events)


def onsite_during(
    spark: SparkSession,
    tables_dir: str,
    range_start: TimeLike = "2025-03-01 00:00:00",
    range_end: TimeLike = "2025-03-08 00:00:00",
) -> DataFrame:
    """Widgets on site at some moment of ``[range_start, range_end)``, with how many of
    their trips' spans overlap it and the earliest such arrival.  The overlap test is a
    plain predicate per span, so no time grid is built."""
    start, end = ntz(range_start), ntz(range_end)
    spans = onsite_intervals(spark, tables_dir)
    until = F.col("onsite_until")
    overlapping = spans.where((F.col("onsite_from") < end) & (until.isNull() | (until > start)))
    return overlapping.groupBy(S.entity).agg(
        F.count("*").alias("trips_onsite"), F.min("onsite_from").alias("first_onsite_from")
    )


def _change_runs(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Runs of constant ``value`` over each trip's event days: (entity, trip, start,
    end, name), where ``end`` is the first day of the next run and NULL for the last.
    Windows run over one row per trip and event day, at most one row per calendar day."""
    by_day = Window.partitionBy(S.entity, S.trip).orderBy("_day")
    marked = rows.select(S.entity, S.trip, "_day", value.alias(name)).withColumn(
        "_changed", F.coalesce(~F.col(name).eqNullSafe(F.lag(name).over(by_day)), F.lit(True))
    )
    changes = marked.where(F.col("_changed"))
    return changes.select(
        S.entity, S.trip, F.col("_day").alias("_start"),
        F.lead("_day").over(by_day).alias("_end"), name,
    )


def daily_onsite_counts_of(log: DataFrame) -> DataFrame:
    """Widgets on site at the end of each day, from the earliest to the latest event day.

    A widget's state changes only on days it has events.  Events are reduced to one row
    per (widget, trip, day); running maxima over a trip's days give its live arrival and
    whether it has a live departure as of each of them, and those values form runs.  On
    each of a widget's event days the winner is the greatest (arrival, trip) among the
    trip runs covering it: runs that never end enter through a running maximum over the
    widget's days, and only runs that do end are spread over the days they cover.  The
    winner's departure run then says whether the widget is on site, and the day counts
    are running sums of the per-day changes.  Every window covers at most one row per
    calendar day of a trip or widget, however many events a busy widget or trip has.
    """
    valid = valid_events(log).withColumn("_day", F.to_date(F.col(S.event_time)))
    ty, ts = F.col(S.event_type), F.col(S.event_time)
    per_day = valid.groupBy(S.entity, S.trip, "_day").agg(
        *[F.max(F.when(ty == code, ts)).alias(f"_m{code}") for code in S.type_codes]
    )
    # Every branch below starts from this aggregate, and they part after it, so it is
    # written once as a table under the checkpoint folder (one row per trip and event
    # day, far smaller than the log) instead of each branch scanning and aggregating
    # the log again.
    spark = log.sparkSession
    written = f"{new_workspace(spark, 'daily-onsite')}/trip_days"
    per_day.write.parquet(written)
    per_day = spark.read.schema(per_day.schema).parquet(written)
    so_far = Window.partitionBy(S.entity, S.trip).orderBy("_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_day.select(
        S.entity, S.trip, "_day",
        *[F.max(f"_m{code}").over(so_far).alias(f"_r{code}") for code in S.type_codes],
    )

    def live(value: str, cancel: str) -> Column:
        return F.when(F.col(cancel).isNull() | (F.col(value) >= F.col(cancel)), F.col(value))

    a, xa, d, xd = (f"_r{code}" for code in S.type_codes)
    arrival_runs = _change_runs(running, live(a, xa), S.arrival).where(F.col(S.arrival).isNotNull())
    departure_runs = _change_runs(running, live(d, xd).isNotNull(), "_departed")
    key = derive.arrival_trip_key(F.col(S.arrival), F.col(S.trip))

    widget_days = per_day.select(S.entity, F.col("_day").alias("onsite_day")).distinct()
    lasting = arrival_runs.where(F.col("_end").isNull()).groupBy(
        S.entity, F.col("_start").alias("onsite_day")
    ).agg(F.max(key).alias("_lasting"))
    ending = arrival_runs.where(F.col("_end").isNotNull()).select(
        S.entity, key.alias("_key"),
        F.explode(F.sequence(F.col("_start"), F.date_sub(F.col("_end"), 1))).alias("onsite_day"),
    ).groupBy(S.entity, "onsite_day").agg(F.max("_key").alias("_ending"))
    widget_so_far = Window.partitionBy(S.entity).orderBy("onsite_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    winners = (
        widget_days.join(lasting, [S.entity, "onsite_day"], "left")
        .join(ending, [S.entity, "onsite_day"], "left")
        .select(
            S.entity, "onsite_day",
            F.greatest(F.max("_lasting").over(widget_so_far), F.col("_ending")).alias("_winner"),
        )
        .withColumn(S.trip, derive.trip_of_key(F.col("_winner")))
    )
    departed = winners.where(F.col("_winner").isNotNull()).join(departure_runs, [S.entity, S.trip]).where(
        (F.col("_start") <= F.col("onsite_day"))
        & (F.col("_end").isNull() | (F.col("onsite_day") < F.col("_end")))
    ).select(S.entity, "onsite_day", "_departed")
    flags = winners.join(departed, [S.entity, "onsite_day"], "left").select(
        S.entity, "onsite_day",
        (F.col("_winner").isNotNull() & ~F.coalesce(F.col("_departed"), F.lit(False))).cast("int").alias("_on"),
    )
    by_widget_day = Window.partitionBy(S.entity).orderBy("onsite_day")
    changes = flags.select(
        "onsite_day", (F.col("_on") - F.coalesce(F.lag("_on").over(by_widget_day), F.lit(0))).alias("_change")
    ).groupBy("onsite_day").agg(F.sum("_change").alias("_change"))
    # One row per calendar day between the log's first and last event days, from the
    # per-day aggregate (an empty log gives no days and no rows).
    bounds = per_day.agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    days = bounds.select(F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("onsite_day"))
    calendar = Window.orderBy("onsite_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "onsite_day", "left").select(
        "onsite_day",
        F.sum(F.coalesce(F.col("_change"), F.lit(0))).over(calendar).cast("bigint").alias("onsite"),
    )


def daily_onsite_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of widgets on site at the end of each day, as the log now describes it."""
    return daily_onsite_counts_of(tables(spark, tables_dir).events)


HOUR_MICROS = 3600 * 1_000_000


def peak_onsite_of(log: DataFrame) -> DataFrame:
    """Per day from the first to the last valid event: the most widgets on site at one moment,
    midnight at its start included, and the first moment with that many.

    Arrivals on site and departures from it add up to the count.  They are summed within each
    hour and over whole hours apart, so that no task sees more than an hour's moments."""
    spans = state_over_time(log, S.event_time).where(is_onsite())
    moves = spans.select(F.explode(F.array(
        F.struct(F.col("moment").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"))
    )).alias("move")).select("move.*").where(F.col("at").isNotNull())
    first_and_last = valid_events(log).agg(F.min(S.event_time).cast("date").alias("first"), F.max(S.event_time).cast("date").alias("last"))
    days = first_and_last.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    midnights = days.select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("n"))
    changes = moves.unionByName(midnights).groupBy("at").agg(F.sum("n").alias("n")).withColumn("hour", F.floor(epoch_micros(F.col("at")) / HOUR_MICROS))
    # Stated for both uses, this lets them share one shuffle; the join would infer it for one only.
    changes = changes.where(F.col("hour").isNotNull())
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("hour").agg(F.sum("n").alias("n")).select("hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = changes.withColumn("onsite", F.sum("n").over(within)).join(hours, "hour").withColumn("onsite", F.col("onsite") + F.col("before"))
    best = F.min(F.struct((-F.col("onsite")).alias("minus"), F.col("at").alias("at")))
    return counts.groupBy(F.col("at").cast("date").alias("onsite_day")).agg(best.alias("best")).select(
        "onsite_day", (-F.col("best.minus")).alias("peak"), F.col("best.at").alias("peak_at")
    )


def peak_onsite_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most widgets on site at any one moment of each day, and when, to plan for space."""
    return peak_onsite_of(tables(spark, tables_dir).events)
