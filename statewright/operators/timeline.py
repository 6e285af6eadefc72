"""A widget's state at every moment of a clock.

The clock is the time at which events happened, or the time at which their rows reached the
log.  As it moves on, a trip goes through versions, each valid until the trip's next.  The
widget's state at a moment comes from the valid version with the latest live arrival.  That
version may be old, as a cancellation can bring an earlier trip back, so no running maximum
finds it.

Few versions are ever brought back from, though.  A version *lasts* if its trip never has an
earlier live arrival again: whatever replaces it is greater, so it can stay in a running
maximum for good.  Only versions that do not last must be dropped when they end.  So for most
widgets, windows over the widget's own rows do it all, and the log is shuffled once.

A busy widget's rows would not fit one task.  All its versions are numbered in the order of the
clock.  Those that last enter running maxima, taken within runs of numbers and over whole runs.
Each of the others is valid for a range of numbers, which is cut into aligned blocks of
1, 8, 64, ... numbers, and every block keeps the greatest version covering it.  A moment then
looks up the blocks that contain its number, one of each size.  So the work of a busy widget
spreads over all tasks, and only the narrow look-ups grow with n log n.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statewright.functions.predicates import any_differs, valid_events
from statewright.operators.derive import MAXIMA, trip_state_from_maxima
from statewright.session import checkpoint_root
from statewright.spec import WIDGETS, EventLogSpec


# A widget with more events than this is spread over tasks.  Up to it, a moment may look at all
# earlier versions of its widget that do not last.
BUSY = 256

# A busy widget's running maxima are taken within runs of 2^12 versions, then over the runs.
RUN_BITS = 12


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``pos``, each row's number in the order of the given columns, from 0 on.

    Rows are sorted over all partitions and written once.  Only each partition's size comes
    to the driver."""
    checkpoint_root(df.sparkSession)
    rows = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = sorted(tuple(r) for r in rows.groupBy(part.alias("_part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = df.sparkSession.createDataFrame([(p, b - (p << 33)) for (p, _), b in zip(sizes, before)], "_part long, _shift long")
    placed = rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def trip_versions(log: DataFrame, clock: str, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Each trip's live arrival and departure and latest event after every change of the clock.

    The window holds one row for each moment of a trip."""
    key = [spec.entity, spec.trip]
    latest = [F.max(F.when(F.col(spec.event_type) == code, F.col(spec.event_time))).alias(name) for code, name in zip(spec.type_codes, MAXIMA)]
    moments = valid_events(log, spec).where(F.col(clock).isNotNull()).groupBy(*key, F.col(clock).alias("moment")).agg(*latest)
    so_far = Window.partitionBy(*key).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.select(*key, "moment", *[F.max(name).over(so_far).alias(name) for name in MAXIMA])
    return trip_state_from_maxima(running, spec, "moment")


def greatest_covering(ranges: DataFrame, points: DataFrame, value: str) -> DataFrame:
    """``points`` (pos, span) with the greatest ``value`` over the ``ranges`` (lo, hi, value)
    that contain their ``pos``.  No range around a point is longer than its ``span``."""
    def block_levels(n: Column) -> Column:
        """One row for each size of block that fits into ``n`` numbers; a size is 8 times the last."""
        return F.explode(F.sequence(F.lit(0), F.floor((F.length(F.bin(n)) - 1) / 3).cast("int"))).alias("level")

    def numbers(first: str, end: str) -> str:
        return f"IF({first} < {end}, sequence({first}, {end} - 1), array())"

    levels = ranges.select("*", block_levels(F.col("hi") - F.col("lo")))
    edges = levels.withColumns({"_first": F.expr("-shiftright(-lo, 3 * level)"), "_end": F.expr("shiftright(hi, 3 * level)")}).where("_first < _end")
    # Of each size, only the blocks outside those of the next size.
    inner = edges.withColumns({"_from": F.expr("8 * -shiftright(-_first, 3)"), "_to": F.expr("8 * shiftright(_end, 3)")})
    outside = F.expr(f"IF(_from < _to, concat({numbers('_first', '_from')}, {numbers('_to', '_end')}), {numbers('_first', '_end')})")
    greatest = inner.select("level", F.explode(outside).alias("block"), value).groupBy("level", "block").agg(F.max(value).alias(value))
    around = points.select("pos", block_levels(F.col("span"))).withColumn("block", F.expr("shiftright(pos, 3 * level)"))
    found = around.join(greatest, ["level", "block"]).groupBy("pos").agg(F.max(value).alias(value))
    return points.join(found, "pos", "left")


def lasts(spec: EventLogSpec = WIDGETS) -> Column:
    """True for a trip's version if no later one of the trip has an earlier live arrival, or none."""
    later = Window.partitionBy(spec.entity, spec.trip).orderBy(F.desc("moment")).rowsBetween(Window.unboundedPreceding, -1)
    arrival = F.col(spec.arrival)
    return (F.count("*").over(later) == F.count(arrival).over(later)) & F.coalesce(F.min(arrival).over(later) >= arrival, F.lit(True))


def state_over_time(log: DataFrame, clock: str, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """Each widget's state from every moment at which its state changes, as the log showed it then.

    Columns: entity, moment, the four state columns, and ``until``, the moment of the next
    change (NULL for the last).  With ``clock`` set to the event time, a moment's state comes
    from the events up to it; with the time of recording, from the rows recorded up to it.
    Ties go to the highest trip, and rows of one moment take effect together."""
    events = valid_events(log, spec).where(F.col(spec.entity).isNotNull())
    checkpoint_root(log.sparkSession)
    busy = events.groupBy(spec.entity).count().where(F.col("count") > BUSY).select(spec.entity).checkpoint()
    if busy.isEmpty():
        return states_by_widget(events, clock, spec)
    busy = F.broadcast(busy)
    others = states_by_widget(events.join(busy, spec.entity, "left_anti"), clock, spec)
    return others.unionByName(states_by_number(events.join(busy, spec.entity, "left_semi"), clock, spec))


def states_by_widget(log: DataFrame, clock: str, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """:func:`state_over_time` with all rows of a widget in one task."""
    arrival, moment = F.col(spec.arrival), F.col("moment")
    trip = Window.partitionBy(spec.entity, spec.trip)
    versions = trip_versions(log.repartition(spec.entity), clock, spec).withColumns({"_lasts": lasts(spec), "_end": F.lag("moment").over(trip.orderBy(F.desc("moment")))})
    # A trip's versions with the same arrival are ordered by their moments.
    version = F.struct(spec.arrival, spec.trip, "moment", spec.departure)
    # This frame includes all rows of the moment.
    so_far = Window.partitionBy(spec.entity).orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = versions.select(
        spec.entity, "moment", F.max(spec.last_event).over(so_far).alias(spec.last_event),
        F.max(F.when(arrival.isNotNull() & F.col("_lasts"), version)).over(so_far).alias("_lasting"),
        F.collect_list(F.when(arrival.isNotNull() & ~F.col("_lasts"), F.struct(version.alias("version"), "_end"))).over(so_far).alias("_ending"),
    )
    valid = F.filter("_ending", lambda v: v["_end"] > moment)
    live = F.greatest("_lasting", F.array_max(F.transform(valid, lambda v: v["version"])))
    states = found.withColumn("_live", live).select(
        spec.entity, "moment", F.col(f"_live.{spec.trip}").alias(spec.last_trip), spec.last_event,
        F.col(f"_live.{spec.arrival}").alias(spec.arrival), F.col(f"_live.{spec.departure}").alias(spec.departure),
    )
    in_order = Window.partitionBy(spec.entity).orderBy("moment")
    before = states.withColumns({"_before": F.lag("moment").over(in_order), **{f"_{c}": F.lag(c).over(in_order) for c in spec.state_values}})
    changes = before.where(F.col("_before").isNull() | any_differs([(F.col(c), F.col(f"_{c}")) for c in spec.state_values]))
    return changes.select(spec.entity, "moment", F.lead("moment").over(in_order).alias("until"), *spec.state_values)


def states_by_number(log: DataFrame, clock: str, spec: EventLogSpec = WIDGETS) -> DataFrame:
    """:func:`state_over_time` with the rows of each widget spread over all tasks."""
    versions = numbered(trip_versions(log, clock, spec).withColumn("_lasts", lasts(spec)), spec.entity, "moment", spec.trip)
    widgets = versions.groupBy(spec.entity).agg((F.max("pos") + 1).alias("_end"), F.count("*").alias("span"))
    live = F.when(F.col(spec.arrival).isNotNull(), F.struct(spec.arrival, spec.trip, "moment", spec.departure))
    placed = versions.join(widgets, spec.entity).withColumns({"live": live, "_run": F.expr(f"shiftright(pos, {RUN_BITS})")})
    # What lasts enters running maxima, within runs of numbers and over whole runs.
    maxima = {"_lasting": F.when(F.col("_lasts"), F.col("live")), "_last": F.col(spec.last_event)}
    so_far = Window.partitionBy(spec.entity, "_run").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(spec.entity).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    running = placed.select(spec.entity, "moment", "span", "pos", "_run", *[F.max(v).over(so_far).alias(c) for c, v in maxima.items()])
    runs = placed.groupBy(spec.entity, "_run").agg(*[F.max(v).alias(c) for c, v in maxima.items()])
    before = runs.select(spec.entity, "_run", *[F.max(c).over(earlier).alias(f"{c}_before") for c in maxima])
    # The last version of a moment sees all that took effect at it.
    moments = running.join(before, [spec.entity, "_run"]).groupBy(spec.entity, "moment", "span").agg(
        F.max("pos").alias("pos"), *[F.max(F.greatest(c, f"{c}_before")).alias(c) for c in maxima]
    )
    following = F.lead("pos").over(Window.partitionBy(spec.entity, spec.trip).orderBy("pos"))
    ranges = placed.select(F.col("pos").alias("lo"), F.coalesce(following, F.col("_end")).alias("hi"), "live", "_lasts")
    found = greatest_covering(ranges.where("live IS NOT NULL AND NOT _lasts").drop("_lasts"), moments, "live")
    states = numbered(found.withColumn("live", F.greatest("live", "_lasting")).select(
        spec.entity, "moment", F.col(f"live.{spec.trip}").alias(spec.last_trip), F.col("_last").alias(spec.last_event),
        F.col(f"live.{spec.arrival}").alias(spec.arrival), F.col(f"live.{spec.departure}").alias(spec.departure),
    ), spec.entity, "moment")
    # Neighbours are joined by number, so a busy widget needs no window of its own.
    before = states.select((F.col("pos") + 1).alias("pos"), F.col(spec.entity).alias("_entity"), *[F.col(c).alias(f"_{c}") for c in spec.state_values])
    differs = ~F.col(spec.entity).eqNullSafe(F.col("_entity")) | any_differs([(F.col(c), F.col(f"_{c}")) for c in spec.state_values])
    changes = numbered(states.join(before, "pos", "left").where(differs).select(spec.entity, "moment", *spec.state_values), spec.entity, "moment")
    after = changes.select((F.col("pos") - 1).alias("pos"), F.col(spec.entity).alias("_entity"), F.col("moment").alias("_next"))
    until = F.when(F.col(spec.entity).eqNullSafe(F.col("_entity")), F.col("_next")).alias("until")
    return changes.join(after, "pos", "left").select(spec.entity, "moment", until, *spec.state_values)
