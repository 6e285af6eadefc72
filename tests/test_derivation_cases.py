"""Hand-built logs for each rule of the derivation, including ties."""

import pytest
from helpers import events_df, minute, spark_bag, state_row

from statewright.operators import derive
from statewright.plans.occupancy import daily_onsite_counts_of, is_onsite

# Widget -> events; the expected state follows each case.
CASES = {
    1: "A1@10",                        # on site
    2: "A1@10 L1@20",                  # departed
    3: "A1@10 xA1@20",                 # cancelled arrival: no trip, arrival or departure
    4: "A1@10 L1@20 xL1@30",           # cancelled departure
    5: "A1@10 L1@20 A2@30 xA2@40",     # falls back to the earlier trip
    6: "A1@10 xA1@20 A1@30",           # arrives again after a cancel
    7: "A1@10 xA1@10",                 # equal time does not cancel an arrival
    8: "A1@10 A1@20 xA1@30",           # one cancel voids both arrivals
    9: "A1@10 xA2@20",                 # a cancel on another trip does not count
    10: "L1@10",                       # never arrived
    11: "L1@10 A1@20",                 # departure before arrival is kept
    12: "A1@10 L1@20 xL1@30 L1@40",    # leaves again after a cancel
    13: "A1@10 A2@20 L1@30",           # departure on an old trip does not count
    14: "A1@10 L1@20 xL1@20",          # equal time does not cancel a departure
}

EXPECTED = {
    state_row(1, 1, 10, 10, None), state_row(2, 1, 20, 10, 20), state_row(3, None, 20, None, None),
    state_row(4, 1, 30, 10, None), state_row(5, 1, 40, 10, 20), state_row(6, 1, 30, 30, None),
    state_row(7, 1, 10, 10, None), state_row(8, None, 30, None, None), state_row(9, 1, 20, 10, None),
    state_row(10, None, 10, None, None), state_row(11, 1, 20, 20, 10), state_row(12, 1, 40, 10, 40),
    state_row(13, 2, 30, 20, None), state_row(14, 1, 20, 10, 20),
}

TIES = {
    20: "A1@10 A2@10",            # two live trips arrive together
    21: "A1@10 A2@10 xA2@20",     # the cancelled trip still shows under ties="all"
}


@pytest.fixture()
def cases(spark):
    return events_df(spark, CASES)


def test_state_per_rule(cases):
    assert set(spark_bag(derive.widget_state(cases))) == EXPECTED
    assert sum(spark_bag(derive.widget_state(cases)).values()) == 14


def test_all_ties_mode_equals_max_trip_without_ties(cases):
    assert spark_bag(derive.widget_state(cases, ties="all")) == spark_bag(derive.widget_state(cases))


def test_stored_and_onsite_counts(cases):
    state = derive.widget_state(cases)
    assert state.where("arrival_date IS NOT NULL").count() == 11
    assert state.where(is_onsite()).count() == 6


def test_repeated_rows_change_nothing(spark, cases):
    doubled = cases.unionByName(cases).unionByName(cases.limit(5))
    assert spark_bag(derive.widget_state(doubled)) == spark_bag(derive.widget_state(cases))


def test_invalid_rows_are_ignored(spark, cases):
    from statewright.sources.tables import EVENT_SCHEMA

    # Made up for the test: rows a real feed could deliver broken.
    broken = spark.createDataFrame(
        [(1, 1, None, minute(99), minute(99)), (1, 1, 1, None, minute(99)), (1, 5, 1, minute(99), minute(99)),
         (1, 0, 1, minute(99), minute(99))],
        EVENT_SCHEMA,
    )
    assert spark_bag(derive.widget_state(cases.unionByName(broken))) == spark_bag(derive.widget_state(cases))


def test_ties(spark):
    log = events_df(spark, TIES)
    assert spark_bag(derive.widget_state(log, ties="all")) == spark_bag(
        spark.createDataFrame(
            [state_row(20, 1, 10, 10, None), state_row(20, 2, 10, 10, None),
             state_row(21, 1, 20, 10, None), state_row(21, 2, 20, 10, None)],
            derive.widget_state(log).schema,
        )
    )
    assert set(spark_bag(derive.widget_state(log))) == {state_row(20, 2, 10, 10, None), state_row(21, 1, 20, 10, None)}
    tied = {(r.widget_id, r.trips, r.live_trips) for r in derive.tied_latest_arrivals(log).collect()}
    assert tied == {(20, 2, 2), (21, 2, 1)}


def test_empty_log(spark):
    from statewright.sources.tables import EVENT_SCHEMA

    empty = spark.createDataFrame([], EVENT_SCHEMA)
    assert derive.widget_state(empty).count() == 0
    assert derive.widget_state(empty, ties="all").count() == 0
    assert derive.high_water_mark(empty).collect()[0][0] is None
    assert daily_onsite_counts_of(empty).count() == 0
    assert derive.widget_state(empty).where(is_onsite()).count() == 0


def test_cancelled_and_uncancelled_partition_the_events(cases):
    arrivals = {(r[0], r[1], r[2]) for r in derive.uncancelled(cases, "arrival").collect()}
    departures = {(r[0], r[1], r[2]) for r in derive.uncancelled(cases, "departure").collect()}
    voided = {(r[0], r[1], r[2], r[3]): r[4] for r in derive.cancelled(cases).collect()}
    every = {(r[0], r[1], r[2], r[3]) for r in cases.where("event_type_id IN (1, 3)").collect()}
    live = {(w, 1, t, a) for w, t, a in arrivals} | {(w, 3, t, d) for w, t, d in departures}
    assert live.isdisjoint(voided) and live | set(voided) == every
    # Widget 8: one cancel at minute 30 voids both arrivals; widget 6: the first arrival.
    assert voided[(8, 1, 1, minute(10))] == minute(30) and voided[(8, 1, 1, minute(20))] == minute(30)
    assert voided[(6, 1, 1, minute(10))] == minute(20)


def test_single_event_trips(cases):
    singles = {(r[0], r[1]) for r in derive.single_event_trips(cases).collect()}
    assert singles == {(1, 1), (9, 1), (9, 2), (10, 1), (13, 2)}


def test_daily_counts_follow_the_log(spark):
    # Day 1: widget 1 arrives; day 2: it leaves and widget 2 arrives; day 4: widget 2's
    # arrival is cancelled.  Day 3 has no events and keeps day 2's count.
    day = 24 * 60
    log = events_df(spark, {1: f"A1@10 L1@{day + 10}", 2: f"A1@{day + 20} xA1@{3 * day + 5}"})
    counts = {r.onsite_day.day: r.onsite for r in daily_onsite_counts_of(log).collect()}
    assert counts == {1: 1, 2: 1, 3: 1, 4: 0}


def test_first_canceller_found_across_time_blocks(spark):
    import random

    from statewright.sources.tables import EVENT_SCHEMA

    rng = random.Random(7)
    rows = []
    for widget in (1, 2):
        for trip in (1, 2, 3):
            # One busy trip with events spread over many blocks, and two quieter ones.
            for _ in range(120 if (widget, trip) == (1, 1) else 12):
                at = minute(rng.randrange(0, 600))
                rows.append((widget, rng.choice((1, 2, 3, 4)), trip, at, at))
    rows += rows[:15]  # repeated rows count once
    log = spark.createDataFrame(rows, EVENT_SCHEMA)

    expected = {}
    for w, ty, trip, at, _ in set(rows):
        if ty in (1, 3):
            later = [c_at for cw, cty, ctrip, c_at, _ in set(rows)
                     if (cw, cty, ctrip) == (w, ty + 1, trip) and c_at > at]
            if later:
                expected[(w, ty, trip, at)] = min(later)
    assert len(expected) > 50
    for block in (60 * 1_000_000, 3600 * 1_000_000, 10**15):
        found = {(r[0], r[1], r[2], r[3]): r[4] for r in derive.cancelled(log, block_micros=block).collect()}
        assert found == expected
