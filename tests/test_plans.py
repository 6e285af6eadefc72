"""Plan shape: built-in expressions only, no pair-producing joins, filters at the scan."""

import re

import pytest
from helpers import events_df, spark_bag
from test_derivation_cases import CASES

from statewright.operators import derive, timeline
from statewright.plans.occupancy import peak_onsite_of
from statewright.plans import derivation, maintenance
from statewright.plans.catalog import JOBS
from statewright.plans.common import tables
from statewright.plans.refresh import picked_log, widgets_after, written_keys
from statewright.sources.store import WidgetStore

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
READ_ONLY = [
    "widget_latest_state", "widget_latest_state_max_trip", "trip_latest_state", "cancelled_events",
    "tied_latest_arrivals", "reconcile_state", "daily_onsite_counts", "merge_counts",
    "check_event_primary_key", "event_type_counts", "onsite_count_drift", "queue_stale_keys",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_pairs(spark, data_dir, name):
    text = plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES + PAIR_NODES), text


def test_time_filter_reaches_the_scan(spark, data_dir):
    keys = widgets_after(tables(spark, f"{data_dir}/sf0.001").events, "2025-03-24 06:00:00")
    text = keys._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThan(event_date" in text


def test_key_filter_reaches_the_scan(spark, data_dir):
    text = plan(derivation.widget_history(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(widget_id,1000777)" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(derivation.last_event_per_widget(spark, f"{data_dir}/sf0.001"))
    assert "recorded_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_latest_state_is_one_scan_and_combinable(spark, data_dir):
    text = plan(derivation.widget_latest_state_max_trip(spark, f"{data_dir}/sf0.001"))
    assert text.count("FileScan parquet") == 1
    assert "partial_max" in text


def test_no_op_refresh_skips_the_write(spark, data_dir):
    rows = maintenance.merge_since_high_water_mark(spark, f"{data_dir}/sf0.001")
    assert set(r.action for r in rows.collect()) == {"keep"}


def test_cancellation_scan_splits_trips_by_time_block(spark, data_dir):
    df = derivation.cancelled_events(spark, f"{data_dir}/sf0.001")
    df.collect()
    text = plan(df)
    final = text.split("Initial Plan")[0]
    # The event-level window is partitioned by time block as well as trip, the only
    # window over a whole trip side sees one row per block, and the log is read once.
    windows = [line for line in final.splitlines() if "Window [" in line]
    assert len(windows) == 2
    events = [w for w in windows if "RangeFrame" in w]
    assert len(events) == 1
    assert re.search(r"windowspecdefinition\(widget_id#\d+L?, trip_id#\d+, _side#\d+, _block#\d+L?, ", events[0])
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


@pytest.mark.parametrize("computed", [False, True], ids=["queue", "since"])
def test_busy_widget_is_split_in_narrow_refreshes(spark, data_dir, scratch, computed):
    folder = tables(spark, f"{data_dir}/sf0.01")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    # Eight files, since a partition can be split only between the tasks that wrote it.
    folder.events.repartition(8).write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    keys = folder.queue
    if computed:
        keys = written_keys(WidgetStore(spark, f"{scratch}/store"), widgets_after(folder.events, "2025-03-24"))
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        state = derive.widget_state(picked_log(log, keys))
        state.collect()
        text = state._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in text
    assert re.search(r"hashpartitioning\(widget_id#\d+L?, trip_id", text)


def test_state_over_time_shuffles_the_log_once(spark):
    text = plan(timeline.state_over_time(events_df(spark, CASES), "recorded_at"))
    assert text.count("Exchange") == 1, text


def test_peak_onsite_derives_the_spans_once(spark):
    peaks = peak_onsite_of(events_df(spark, CASES))
    assert peaks.collect()
    final = plan(peaks).split("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(at#", final)) == 1, final


@pytest.mark.parametrize("clock", ["recorded_at", "event_date"])
def test_a_widget_has_the_same_states_spread_or_not(spark, clock):
    # Made up for the test: cancellations that bring older trips back, at shared moments.
    rows = spark.range(600).selectExpr(
        "id % 20 AS widget_id", "CAST(1 + abs(hash(id)) % 4 AS smallint) AS event_type_id", "CAST(abs(hash(id, 1)) % 4 AS int) AS trip_id",
        "timestamp_ntz'2025-02-01' + make_interval(0, 0, 0, 0, 0, abs(hash(id, 2)) % 30) AS event_date",
        "timestamp_ntz'2025-02-01' + make_interval(0, 0, 0, 0, 0, abs(hash(id, 3)) % 30) AS recorded_at",
    )
    alone = spark_bag(timeline.states_by_widget(rows, clock))
    assert alone == spark_bag(timeline.states_by_number(rows, clock))
    assert len(alone) > 100
