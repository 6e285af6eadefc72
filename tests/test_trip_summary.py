"""Batches folded into the trip summary, and merges that replace single buckets."""

from pathlib import Path

import pytest
from helpers import events_df, seeded_store, spark_bag, write_tables
from pyspark.sql import functions as F
from test_derivation_cases import CASES

from statewright.functions.buckets import bucket_of
from statewright.operators import derive
from statewright.plans import refresh
from statewright.sources.store import WidgetStore

STORED = {1: "A1@10", 2: "A1@10", 3: "A1@10", 9: "A1@10 L1@20", 30: "A7@5"}  # an older load; 30 has no events now


def files(store: WidgetStore) -> dict[str, list[str]]:
    """The stored state's Parquet files by bucket folder."""
    folder = Path(store.state.locations()[-1].removeprefix("file:"))
    return {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in folder.glob("widget_bucket=*")}


@pytest.fixture()
def store(spark, scratch):
    stored = derive.widget_state(events_df(spark, STORED)).where("arrival_date IS NOT NULL")
    tables = write_tables(spark, f"{scratch}/tables", events=events_df(spark, CASES), state=stored)
    return seeded_store(spark, f"{scratch}/store", tables, state="widget_state", log="widget_events")


def test_merge_of_one_widget_leaves_other_buckets_in_place(spark, store):
    everyone = store.log.read().select("widget_id").distinct()
    refresh.merge_picked(store, everyone)
    late = events_df(spark, {1: "A9@900"})
    store.log.append(late)
    before, state = files(store), spark_bag(store.state.read().where("widget_id <> 1"))
    outcome = refresh.merge_widget(store, 1)
    after = files(store)
    bucket = spark.range(1, 2).select(bucket_of(F.col("id"), store.state.buckets)).first()[0]
    assert {name for name in after if after[name] != before.get(name)} == {f"widget_bucket={bucket}"}
    assert spark_bag(store.state.read().where("widget_id <> 1")) == state
    assert outcome.affected == outcome.counts["update"] == 1
    assert outcome.rows.count() == sum(state.values()) + 1


def test_a_deleted_widget_is_reported_once(spark, store):
    first = refresh.merge_picked(store, spark.createDataFrame([(i,) for i in [*CASES, 30]], "widget_id long"))
    gone = [r.widget_id for r in first.rows.where("action = 'delete'").collect()]
    again = refresh.merge_picked(store, spark.createDataFrame([(i,) for i in gone], "widget_id long"))
    assert gone and again.affected == 0
    assert spark_bag(again.rows.drop("action")) == spark_bag(store.state.read())


def test_folded_batches_equal_a_merge_from_the_whole_log(spark, store, scratch):
    log = store.log.read()
    parts = [log.where("event_type_id IN (2, 3)"), log.where("event_type_id IN (1, 4) OR widget_id < 5")]  # repeats and late events
    expected = refresh.merge_picked(store, log.select("widget_id").distinct()).rows
    other = WidgetStore(spark, f"{scratch}/other").seed(state=f"{scratch}/tables/widget_state.parquet")
    for part in parts:
        summary, _ = refresh.fold_and_refresh(other, derive.trip_maxima(part))
    assert spark_bag(other.state.read()) == spark_bag(expected.where("action <> 'delete'").drop("action"))
    assert spark_bag(summary.drop("changed")) == spark_bag(derive.trip_maxima(log))
    assert summary.where("changed").count() > 0
    summary, outcome = refresh.fold_and_refresh(other, derive.trip_maxima(parts[0]))
    assert summary.where("changed").count() == 0 and outcome.affected == 0
    summary, outcome = refresh.fold_and_refresh(other, derive.trip_maxima(log.limit(0)))
    assert summary.count() == derive.trip_maxima(log).count() and outcome.affected == 0
