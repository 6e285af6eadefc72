"""Stream jobs over small event files written by the test, one folder per arrival."""

import re
from pathlib import Path

import pytest
from helpers import events_df, seeded_store, spark_bag, write_tables
from pyspark.sql import functions as F
from test_derivation_cases import CASES

from statewright.operators import derive, merge
from statewright.plans.refresh import classify_picked
from statewright.sources import ingest
from statewright.sources.store import SnapshotTable, WidgetStore
from statewright.sources.tables import EVENT_SCHEMA
from statewright.streaming import jobs as streams

STORED = {1: "A1@10", 2: "A1@10", 9: "A1@10 L1@20", 30: "A7@5"}  # an older load; 30 has no events now


def land(log, landing, pieces):
    """Write the log as ``pieces`` files in widget order, one write after another."""
    ids = sorted({r.widget_id for r in log.select("widget_id").collect()})
    step = -(-len(ids) // pieces)
    for i in range(pieces):
        chunk = ids[i * step:(i + 1) * step]
        log.where(F.col("widget_id").isin(chunk)).coalesce(1).write.parquet(f"{landing}/piece-{i:03d}")


def expected_state(spark, log, stored):
    rows = classify_picked(stored, log)
    return spark_bag(merge.new_state(rows))


def setup(spark, scratch):
    log = events_df(spark, CASES)
    # Repeat some rows in a later file and reorder them: the result must not change.
    log = log.unionByName(log.where("widget_id IN (4, 5, 6)")).orderBy(F.rand(3))
    stored = derive.widget_state(events_df(spark, STORED)).where("arrival_date IS NOT NULL")
    tables = write_tables(spark, f"{scratch}/tables", state=stored)
    store = seeded_store(spark, f"{scratch}/store", tables, state="widget_state")
    return log, stored, store


def test_stream_refresh_equals_batch_merge(spark, scratch):
    log, stored, store = setup(spark, scratch)
    land(log, f"{scratch}/landing", 3)
    run = streams.StreamRun(checkpoint=f"{scratch}/progress")
    result = streams.stream_refresh(spark, f"{scratch}/landing/piece-*", store, run)
    assert spark_bag(result) == expected_state(spark, log, stored)


def test_stream_resumes_after_a_stop(spark, scratch):
    log, stored, store = setup(spark, scratch)
    land(log, f"{scratch}/early", 2)
    run = streams.StreamRun(checkpoint=f"{scratch}/progress")
    for i in range(2):
        spark.read.parquet(f"{scratch}/early/piece-{i:03d}").coalesce(1).write.parquet(f"{scratch}/landing/piece-{i:03d}")
    streams.stream_refresh(spark, f"{scratch}/landing/piece-*", store, run)
    # More files arrive after the stop; a new run with the same progress folder picks
    # up only those.
    land(log, f"{scratch}/late", 1)
    spark.read.parquet(f"{scratch}/late/piece-000").coalesce(1).write.parquet(f"{scratch}/landing/piece-002")
    reopened = WidgetStore(spark, store.root)
    result = streams.stream_refresh(spark, f"{scratch}/landing/piece-*", reopened, run)
    assert spark_bag(result) == expected_state(spark, log, stored)


def test_replayed_batch_is_applied_once(spark, scratch):
    log, stored, store = setup(spark, scratch)
    batch = derive.trip_maxima(log.where("widget_id < 8"))
    assert streams.refresh_batch(store, batch).affected > 0
    state, trips = spark_bag(store.state.read()), store.trips.rows().count()
    assert streams.refresh_batch(store, batch).affected == 0
    assert spark_bag(store.state.read()) == state
    assert store.trips.rows().count() == trips == batch.count()


def test_stream_refresh_keeps_no_log(spark, scratch):
    log, stored, store = setup(spark, scratch)
    land(log, f"{scratch}/landing", 2)
    streams.stream_refresh(spark, f"{scratch}/landing/piece-*", store, streams.StreamRun(checkpoint=f"{scratch}/progress"))
    assert store.log.read().count() == 0
    assert spark_bag(store.trips.rows().drop("changed")) == spark_bag(derive.trip_maxima(log))


def test_stream_refresh_keeps_latest_times_only_in_the_summary(spark, scratch):
    log, _, store = setup(spark, scratch)
    land(log, f"{scratch}/landing", 1)
    streams.stream_refresh(spark, f"{scratch}/landing/piece-*", store, streams.StreamRun(checkpoint=f"{scratch}/progress"))
    progress = {p.name for p in Path(f"{scratch}/progress".removeprefix("file:")).iterdir()}
    assert "commits" in progress and "state" not in progress


def test_stream_onsite_count(spark, scratch):
    log = events_df(spark, CASES)
    land(log, f"{scratch}/landing", 4)
    store = WidgetStore(spark, f"{scratch}/store")
    counts = SnapshotTable(spark, f"{scratch}/counts", streams.COUNT_SCHEMA)
    run = streams.StreamRun(checkpoint=f"{scratch}/progress")
    result = streams.stream_onsite_count(spark, f"{scratch}/landing/piece-*", store, counts, run)
    assert result.collect()[0].onsite == 6
    assert counts.read().count() == 4


def test_onsite_count_after_a_stop_between_its_writes(spark, scratch):
    class Stopping(SnapshotTable):
        def append(self, df, token=None):
            raise RuntimeError("stopped before the count was written")

    land(events_df(spark, CASES), f"{scratch}/landing", 1)
    run = streams.StreamRun(checkpoint=f"{scratch}/progress")
    source, folder = f"{scratch}/landing/piece-*", f"{scratch}/counts"
    with pytest.raises(Exception, match="stopped before the count"):
        streams.stream_onsite_count(spark, source, WidgetStore(spark, f"{scratch}/store"), Stopping(spark, folder, streams.COUNT_SCHEMA), run)
    counts = SnapshotTable(spark, folder, streams.COUNT_SCHEMA)
    result = streams.stream_onsite_count(spark, source, WidgetStore(spark, f"{scratch}/store"), counts, run)
    assert result.collect()[0].onsite == 6


def test_queue_remembers_what_an_earlier_run_added(spark, scratch):
    log = events_df(spark, CASES)
    tables = write_tables(spark, f"{scratch}/tables", queue=[2, 99])
    run = streams.StreamRun(checkpoint=f"{scratch}/progress")
    ids = sorted({r.widget_id for r in log.select("widget_id").collect()})
    for i, part in enumerate((ids[:5], ids[5:])):
        log.where(F.col("widget_id").isin(part)).write.parquet(f"{scratch}/landing/piece-{i}")
        store = WidgetStore(spark, f"{scratch}/store", {"queue": f"{tables}/refresh_queue.parquet"})
        result = streams.stream_queue_populate(spark, f"{scratch}/landing/piece-*", store, "2025-02-01 00:00:00", run)
    assert {(r.widget_id, r.newly_added) for r in result.collect()} == {(2, False), (99, False)} | {(w, True) for w in {*ids} - {2, 99}}


def test_stream_queue_populate(spark, scratch):
    log = events_df(spark, CASES)
    land(log, f"{scratch}/landing", 3)
    tables = write_tables(spark, f"{scratch}/tables", queue=[2, 99])
    store = seeded_store(spark, f"{scratch}/store", tables, queue="refresh_queue")
    run = streams.StreamRun(checkpoint=f"{scratch}/progress")
    result = streams.stream_queue_populate(spark, f"{scratch}/landing/piece-*", store, "2025-02-01 00:30:00", run)
    got = {(r.widget_id, r.newly_added) for r in result.collect()}
    late = {r.widget_id for r in log.where("event_date >= '2025-02-01 00:30:00'").collect()}
    assert got == {(2, False), (99, False)} | {(w, True) for w in late - {2, 99}}


def test_stream_validate_equals_bulk_load(spark, scratch):
    log = events_df(spark, CASES)
    # Made up for the test: copies spread over files, and broken rows.
    broken = spark.createDataFrame([(1, 1, None, None, None), (2, 5, 1, None, None)], EVENT_SCHEMA)
    feed = log.unionByName(log.where("widget_id = 3")).unionByName(broken)
    land(feed, f"{scratch}/landing", 3)
    types = spark.createDataFrame([(i, f"T{i}", f"type {i}") for i in (1, 2, 3, 4)], "event_type_id smallint, event_type_code string, event_type_desc string")
    target = SnapshotTable(spark, f"{scratch}/log", EVENT_SCHEMA)
    rejected = SnapshotTable(spark, f"{scratch}/rejected", EVENT_SCHEMA)
    run = streams.StreamRun(checkpoint=f"{scratch}/progress")
    result = streams.stream_validate_events(spark, f"{scratch}/landing/piece-*", types, target, rejected, run)
    assert spark_bag(result) == spark_bag(ingest.collapse(ingest.validate(feed, types).valid))
    assert rejected.read().count() == 2


def test_a_batch_is_compared_only_with_entries_of_its_own_times(spark, scratch):
    types = spark.createDataFrame([(i, f"T{i}", f"type {i}") for i in (1, 2, 3, 4)], "event_type_id smallint, event_type_code string, event_type_desc string")
    events_df(spark, {1: "A1@10 L1@20", 2: "A1@30 L1@99"}).write.parquet(f"{scratch}/log")
    existing = spark.read.parquet(f"{scratch}/log")
    fresh = ingest.new_entries(events_df(spark, {1: "L1@20 A2@30", 2: "A1@30"}), types, existing).valid
    text = fresh._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"event_date#\d+ >= 2025-02-01 00:20:00", text) and re.search(r"event_date#\d+ <= 2025-02-01 00:30:00", text), text
    assert spark_bag(fresh) == spark_bag(events_df(spark, {1: "A2@30"}))
    assert ingest.new_entries(existing.limit(0), types, existing).valid.isEmpty()
