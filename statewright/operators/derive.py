"""Derive per-trip and per-widget state from a cancellable event log.

An arrival is *live* unless an arrival cancellation of the same widget and trip is
strictly later; a departure likewise against a departure cancellation.  Because a
cancellation only looks forward, a trip has a live arrival exactly when its latest
arrival is not older than its latest arrival cancellation, and then that latest arrival
is the trip's live arrival.  The same holds for departures.  So the correlated
subqueries of the definition collapse into conditional ``max`` aggregates:

1. group by (widget, trip): latest time of each event type and of any event;
2. group by widget: latest event, and the latest live arrival with its trip.

Both steps are combinable aggregates, so Spark pre-aggregates each partition before it
shuffles; a widget with a huge share of the log costs one row per partition in the
second shuffle, not one task holding all of its rows.  Repeated log rows need no
de-duplication for these steps because ``max`` ignores repeats.

Ties (several trips arriving at the widget's latest live arrival time) are settled by
the highest trip, or kept as one row per tied trip with ``ties="all"``, which matches
arrivals back to the winning time by an equi-join on (widget, time).
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statewright.functions.predicates import valid_events
from statewright.functions.timestamps import epoch_micros
from statewright.session import checkpoint_root
from statewright.spec import WIDGETS, EventLogSpec

Ties = Literal["max_trip", "all"]

# Columns of a trip's summary: the latest time of each event type.
MAXIMA = ("last_arrival", "last_arrival_cancel", "last_departure", "last_departure_cancel")


def _latest(code: int, spec: EventLogSpec) -> Column:
    return F.max(F.when(F.col(spec.event_type) == F.lit(code), F.col(spec.event_time)))


def _live(value: str, cancel: str) -> Column:
    """The value when no cancellation is strictly later, else NULL."""
    return F.when(F.col(cancel).isNull() | (F.col(value) >= F.col(cancel)), F.col(value))


def trip_maxima(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """One row per (widget, trip) with a valid event: the latest time of each event type.

    Maxima over parts of a log combine by ``max`` to those of the whole, in any order and
    however often a part is counted, so they can be stored and kept up to date."""
    latest = [_latest(code, spec).alias(name) for code, name in zip(spec.type_codes, MAXIMA)]
    return valid_events(log, spec).groupBy(spec.entity, spec.trip).agg(*latest)


def trip_state(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """:func:`trip_state_from_maxima` of a log."""
    return trip_state_from_maxima(trip_maxima(log, spec), spec)


def trip_state_from_maxima(maxima: DataFrame, spec: EventLogSpec = WIDGETS, *more: str) -> DataFrame:
    """One row per (widget, trip) with a valid event, with the columns named in ``more`` as well.

    Columns: entity, trip, arrival (latest live arrival or NULL), departure (latest live
    departure or NULL, in any order against the arrival) and last event of any type.
    """
    arrival, arrival_cancel, departure, departure_cancel = MAXIMA
    return maxima.select(
        spec.entity,
        spec.trip,
        _live(arrival, arrival_cancel).alias(spec.arrival),
        _live(departure, departure_cancel).alias(spec.departure),
        F.greatest(*MAXIMA).alias(spec.last_event),
        *more,
    )


# Packs (arrival time, trip) into one decimal that orders like the pair: microseconds
# since 1970 times 2^32, plus the trip shifted into [0, 2^32).  A decimal keeps the
# aggregation buffer fixed-width, so Spark runs it as a hash aggregate with code
# generation; a struct would fall back to sorting every partition.
_TRIP_SPAN = 2**32
_TRIP_SHIFT = 2**31


def arrival_trip_key(arrival: Column, trip: Column) -> Column:
    """Sort key of (arrival, trip) for ``max``/``max_by``; NULL without an arrival."""
    return F.when(
        arrival.isNotNull(),
        epoch_micros(arrival).cast("decimal(38,0)") * F.lit(_TRIP_SPAN)
        + (trip.cast("long") + F.lit(_TRIP_SHIFT)),
    )


def trip_of_key(key: Column) -> Column:
    """The trip packed into :func:`arrival_trip_key`."""
    return (F.pmod(key, F.lit(_TRIP_SPAN)) - F.lit(_TRIP_SHIFT)).cast("int")


def widget_state_from_trips(trips: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Per widget: latest event, latest live arrival and its trip (highest on ties), and
    that trip's departure.  Widgets without a live arrival get NULL trip, arrival and
    departure.  One combinable hash aggregate."""
    key = arrival_trip_key(F.col(spec.arrival), F.col(spec.trip))
    per_widget = trips.groupBy(spec.entity).agg(
        F.max(spec.last_event).alias(spec.last_event),
        F.max(spec.arrival).alias(spec.arrival),
        F.max(key).alias("_key"),
        F.max_by(F.col(spec.departure), key).alias(spec.departure),
    )
    return per_widget.select(
        spec.entity,
        trip_of_key(F.col("_key")).alias(spec.last_trip),
        spec.last_event,
        spec.arrival,
        spec.departure,
    )


def _latest_live_arrival(trips: DataFrame, spec: EventLogSpec) -> DataFrame:
    """Per widget: last event and the latest live arrival time ``_t`` (NULL when none)."""
    return trips.groupBy(spec.entity).agg(
        F.max(spec.last_event).alias(spec.last_event),
        F.max(spec.arrival).alias("_t"),
    )


def _arrivals_at_latest(log: DataFrame, per_widget: DataFrame, spec: EventLogSpec) -> DataFrame:
    """(widget, trip) pairs with any valid arrival, live or cancelled, at the widget's
    latest live arrival time.  The join key includes the time, so a widget with many
    arrivals spreads over many partitions."""
    arrivals = (
        valid_events(log, spec)
        .where(F.col(spec.event_type) == F.lit(spec.arrive))
        .select(spec.entity, spec.trip, F.col(spec.event_time).alias("_t"))
    )
    targets = per_widget.where(F.col("_t").isNotNull()).select(spec.entity, "_t", spec.last_event)
    return (
        arrivals.join(targets, [spec.entity, "_t"], "inner")
        .groupBy(spec.entity, spec.trip)
        .agg(F.max("_t").alias("_t"), F.max(spec.last_event).alias(spec.last_event))
    )


def widget_state(log: DataFrame, spec: EventLogSpec = WIDGETS, ties: Ties = "max_trip") -> DataFrame:
    """Latest state of every widget with a valid event.

    ``ties="max_trip"``: one row per widget, ties settled by the highest live trip.
    ``ties="all"``: one row per trip having any arrival (even a cancelled one) at the
    widget's latest live arrival time, each with that trip's live departure; a widget
    without a live arrival still gets one row with NULL trip, arrival and departure.
    """
    trips = trip_state(log, spec)
    if ties == "max_trip":
        return widget_state_from_trips(trips, spec)
    if ties != "all":
        raise ValueError(f"ties must be 'max_trip' or 'all', not {ties!r}")
    # The per-trip table feeds three branches that each need different columns, so
    # Spark would aggregate the whole log once per branch.  It is written once to the
    # checkpoint folder instead: one row per trip, far smaller than the log.
    checkpoint_root(log.sparkSession)
    trips = trips.checkpoint(eager=True)
    per_widget = _latest_live_arrival(trips, spec)
    tied = _arrivals_at_latest(log, per_widget, spec).join(
        trips.select(spec.entity, spec.trip, spec.departure), [spec.entity, spec.trip], "inner"
    )
    with_arrival = tied.select(
        spec.entity,
        F.col(spec.trip).alias(spec.last_trip),
        spec.last_event,
        F.col("_t").alias(spec.arrival),
        spec.departure,
    )
    without_arrival = per_widget.where(F.col("_t").isNull()).select(
        spec.entity,
        F.lit(None).cast("int").alias(spec.last_trip),
        spec.last_event,
        F.lit(None).cast("timestamp_ntz").alias(spec.arrival),
        F.lit(None).cast("timestamp_ntz").alias(spec.departure),
    )
    return with_arrival.unionByName(without_arrival)


def latest_arrivals(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Per widget with a live arrival: every trip with an arrival at the latest live
    arrival time, ties kept.  Columns: entity, trip, arrival."""
    per_widget = _latest_live_arrival(trip_state(log, spec), spec)
    return _arrivals_at_latest(log, per_widget, spec).select(
        spec.entity, spec.trip, F.col("_t").alias(spec.arrival)
    )


def tied_latest_arrivals(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Widgets whose latest live arrival time is shared by two or more trips.

    Columns: entity, arrival (that time), ``trips`` (trips arriving then, live or not)
    and ``live_trips`` (those whose live arrival is that time).
    """
    trips = trip_state(log, spec)
    per_widget = _latest_live_arrival(trips, spec)
    tied = _arrivals_at_latest(log, per_widget, spec).join(
        trips.select(spec.entity, spec.trip, F.col(spec.arrival).alias("_trip_arrival")),
        [spec.entity, spec.trip],
        "inner",
    )
    return (
        tied.groupBy(spec.entity)
        .agg(
            F.max("_t").alias(spec.arrival),
            F.count("*").cast("int").alias("trips"),
            F.count_if(F.col("_trip_arrival") == F.col("_t")).cast("int").alias("live_trips"),
        )
        .where(F.col("trips") >= 2)
    )


def _kind_codes(kind: str, spec: EventLogSpec) -> tuple[int, int, str]:
    if kind == "arrival":
        return spec.arrive, spec.cancel_arrive, spec.arrival
    if kind == "departure":
        return spec.leave, spec.cancel_leave, spec.departure
    raise ValueError(f"kind must be 'arrival' or 'departure', not {kind!r}")


def uncancelled(log: DataFrame, kind: str = "arrival", spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Distinct arrivals (or departures) that no strictly later cancellation of the same
    widget and trip voids.  Columns: entity, trip, arrival (or departure) time.

    Cancellations are first reduced to their latest time per trip, so the join is an
    equi-join on (widget, trip) against one row per trip.
    """
    code, cancel_code, out = _kind_codes(kind, spec)
    valid = valid_events(log, spec)
    items = (
        valid.where(F.col(spec.event_type) == F.lit(code))
        .select(spec.entity, spec.trip, F.col(spec.event_time).alias(out))
        .distinct()
    )
    cancels = (
        valid.where(F.col(spec.event_type) == F.lit(cancel_code))
        .groupBy(spec.entity, spec.trip)
        .agg(F.max(spec.event_time).alias("_cancel"))
    )
    return (
        items.join(cancels, [spec.entity, spec.trip], "left")
        .where(F.col("_cancel").isNull() | (F.col(out) >= F.col("_cancel")))
        .select(spec.entity, spec.trip, out)
    )


def latest_departures(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Latest live departure of each (widget, trip) that has one."""
    return (
        trip_state(log, spec)
        .where(F.col(spec.departure).isNotNull())
        .select(spec.entity, spec.trip, spec.departure)
    )


# Width of the time blocks that split one trip's events for the cancellation scan.
CANCEL_BLOCK_MICROS = 3600 * 1_000_000


def cancelled(log: DataFrame, spec: EventLogSpec = WIDGETS, block_micros: int = CANCEL_BLOCK_MICROS) -> DataFrame:
    """Distinct arrivals and departures voided by a strictly later cancellation, with
    ``cancelled_at``, the earliest cancellation that voids each.

    Each event's first canceller is a running minimum over the strictly later events
    of its trip and side (arrival or departure), computed in two levels so that a trip
    with a huge share of the log is split by time instead of sitting in one task:

    1. within each hour-long block of a trip side, a window finds the first later
       cancellation in the same block;
    2. one row per block carries its earliest cancellation, and a window over those
       rows (at most one per hour of the trip) finds the earliest one in any strictly
       later block.

    The event's canceller is the first of the two.  One shuffle on (widget, trip, side,
    block) serves the de-duplication, the first window and the block aggregate; no
    pairs of events are formed.
    """
    # A NULL widget equals no cancellation's widget, so its events are never voided.
    valid = valid_events(log, spec).where(F.col(spec.entity).isNotNull())
    ty, at = F.col(spec.event_type), F.col(spec.event_time)
    part = [spec.entity, spec.trip, "_side"]
    rows = valid.select(
        spec.entity,
        spec.event_type,
        spec.trip,
        spec.event_time,
        ty.isin(spec.arrive, spec.cancel_arrive).alias("_side"),
        F.floor(epoch_micros(at) / F.lit(block_micros)).alias("_block"),
    )
    # Stated here, the NOT NULL facts the join would infer for one branch only hold for
    # both, so both read the same shuffle and the log is scanned once.
    rows = rows.where(F.col("_side").isNotNull() & F.col("_block").isNotNull())
    # Side and block follow from type and time, so this distinct is that of the events,
    # and it is already clustered by the repartition.
    blocked = rows.repartition(*[F.col(c) for c in part], F.col("_block")).distinct()
    is_cancel = ty.isin(spec.cancel_arrive, spec.cancel_leave)
    cancel_time = F.when(is_cancel, at)
    # Ordered by negated time, the frame "everything before, up to one microsecond
    # before" holds exactly the strictly later events of the block.
    in_block = (
        Window.partitionBy(*part, "_block").orderBy(-epoch_micros(at)).rangeBetween(Window.unboundedPreceding, -1)
    )
    marked = blocked.withColumn("_in_block", F.min(cancel_time).over(in_block))
    later_blocks = Window.partitionBy(*part).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        blocked.groupBy(*part, "_block")
        .agg(F.min(cancel_time).alias("_first"))
        .select(*part, "_block", F.min("_first").over(later_blocks).alias("_later"))
    )
    events = marked.where(~is_cancel)
    found = events.join(carry, part + ["_block"], "left").withColumn(
        "cancelled_at", F.coalesce(F.col("_in_block"), F.col("_later"))
    )
    return found.where(F.col("cancelled_at").isNotNull()).select(
        spec.entity, spec.event_type, spec.trip, spec.event_time, "cancelled_at"
    )


def last_event_per_widget(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Latest valid event of any type per widget, cancellations included."""
    return valid_events(log, spec).groupBy(spec.entity).agg(
        F.max(spec.event_time).alias(spec.last_event)
    )


def high_water_mark(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """One row: the latest valid event time, NULL for an empty log."""
    return valid_events(log, spec).agg(F.max(spec.event_time).alias("high_water_mark"))


def single_event_trips(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """(widget, trip) pairs with exactly one distinct valid event, and that event's type
    and time.

    A trip has one distinct event exactly when its smallest and largest type agree, and its
    smallest and largest time.  Single values keep this a hash aggregate, combined before the
    shuffle; pairs of them would make Spark sort the log."""
    kind, time = spec.event_type, spec.event_time
    trips = valid_events(log, spec).groupBy(spec.entity, spec.trip).agg(
        F.min(kind).alias(kind), F.max(kind).alias("_kind"), F.min(time).alias(time), F.max(time).alias("_time")
    )
    same = (F.col(kind) == F.col("_kind")) & (F.col(time) == F.col("_time"))
    return trips.where(same).select(spec.entity, spec.trip, kind, time)


def distinct_events(log: DataFrame, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Valid events with repeats collapsed, keeping the earliest ``recorded`` time."""
    return valid_events(log, spec).groupBy(*spec.log_key).agg(
        F.min(spec.recorded).alias(spec.recorded)
    )
