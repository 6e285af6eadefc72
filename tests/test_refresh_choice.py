"""Comparing refreshes, searching only recent days, loading a batch, and reported counts."""

import logging

import duckdb
from helpers import duck_bag, events_df, minute, spark_bag, state_row, write_tables
from pyspark.sql import functions as F
from statewright.plans import maintenance, refresh
from statewright.plans.oracle import ORACLE_SQL
from statewright.plans.strategies import compare_refresh_strategies
from statewright.sources.ingest import append_batch
from statewright.sources.store import SnapshotTable, WidgetStore
from statewright.sources.tables import EVENT_SCHEMA

VALID = "trip_id IS NOT NULL AND event_date IS NOT NULL AND event_type_id IN (1, 2, 3, 4)"


def test_pruned_merge_equals_the_plain_one(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = maintenance.merge_since_pruned(spark, folder)
    assert spark_bag(rows.drop("days_searched", "days_read")) == duck_bag(ORACLE_SQL["merge_since"], folder)
    days = f"SELECT count(DISTINCT event_date::DATE) FROM '{folder}/widget_events.parquet'"
    searched, everything = (duckdb.sql(days + part).fetchall()[0][0] for part in (" WHERE event_date >= DATE '2025-03-24'", ""))
    assert rows.select("days_searched", "days_read").distinct().collect() == [(searched, everything)]
    assert searched < everything


def test_batch_refreshes_late_widgets_and_survives_a_stop(spark, scratch):
    log = events_df(spark, {1: "A1@10", 2: "A1@10"})
    types = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "event_type_id smallint")
    folder = write_tables(spark, scratch, events=log, state=[state_row(1, 1, 10, 10, None), state_row(2, 1, 10, 10, None)])
    store = WidgetStore(spark, f"{scratch}/store", {"state": f"{folder}/widget_state.parquet", "log": f"{folder}/widget_events.parquet"})
    rejected = SnapshotTable(spark, f"{scratch}/rejected", EVENT_SCHEMA)
    # Made up: widget 1 gets late events and one that the log has; widget 9's row has no trip.
    batch = events_df(spark, {1: "A1@10 A2@5 L1@12", 3: "A1@40"}).unionByName(events_df(spark, {9: "A1@1"}).withColumn("trip_id", F.lit(None).cast("int")))
    append_batch(batch, types, store.log, rejected, "night-1")  # stopped before the refresh
    rows, outcome = refresh.load_and_refresh(store, batch, types, rejected, "night-1")
    expected = {1: ("update", minute(12), 2), 2: ("keep", None, 0), 3: ("insert", None, 1)}
    assert {r.widget_id: (r.action, r.departure_date, r.new_events) for r in rows.collect()} == expected
    assert outcome.affected == 2 and [r.widget_id for r in rejected.read().collect()] == [9]
    state = spark_bag(store.state.read())
    again, outcome = refresh.load_and_refresh(store, batch, types, rejected, "night-2")
    assert outcome.affected == 0 and again.agg(F.sum("new_events")).first()[0] == 0
    assert spark_bag(store.state.read()) == state
