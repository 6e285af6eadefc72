"""Estimates against their exact values."""

import pytest
from pyspark.sql import functions as F

from statewright.functions.predicates import valid_events
from statewright.plans import estimates
from statewright.plans.checks import reconcile
from statewright.plans.common import tables
from statewright.operators import derive


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dirty_widget_count_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    log = tables(spark, folder).events
    exact = (
        log.where("trip_id IS NOT NULL AND event_date IS NOT NULL AND event_type_id IN (1, 2, 3, 4)")
        .where("event_date > TIMESTAMP_NTZ '2025-03-24 06:00:00'")
        .select("widget_id").distinct().count()
    )
    estimate = estimates.approx_dirty_widget_count(spark, folder).collect()[0].widgets
    assert abs(estimate - exact) <= 0.05 * exact


def test_drift_estimate_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/odd"
    t = tables(spark, folder)
    issues = reconcile(t.state, derive.widget_state(t.events))
    exact = issues.where("issue IN ('no_events', 'no_arrival', 'differs')").count() / t.state.count()
    for seed in (1, 2, 3):
        row = estimates.estimate_state_drift(spark, folder, seed=seed).collect()[0]
        assert row.sampled_rows > 0
        assert abs(row.drift_fraction - exact) <= 0.10 * exact


def test_drift_estimate_samples_tables_of_any_size(spark, data_dir):
    assert all(0 < estimates.sample_fraction(0.1, n) < 1 for n in (1, 1_000, 10**12))
    folder = f"{data_dir}/sf0.01"
    row = estimates.estimate_state_drift(spark, folder, seed=11).collect()[0]
    assert 0 < row.sampled_rows < 0.8 * tables(spark, folder).state.count()


def test_refresh_sizes_are_close_on_every_day(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = {r.start_day: r.widgets for r in estimates.refresh_size_by_start_day(spark, folder).collect()}
    last = valid_events(tables(spark, folder).events).groupBy("widget_id").agg(F.max("event_date").cast("date").alias("last")).toPandas()["last"]
    days = {r.d for r in valid_events(tables(spark, folder).events).select(F.col("event_date").cast("date").alias("d")).distinct().collect()}
    assert set(found) == days
    assert all(abs(found[d] - (last >= d).sum()) <= 0.05 * (last >= d).sum() for d in days)
