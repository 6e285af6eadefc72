"""One starting point, every refresh strategy, and the action each takes per widget.

The stored state is the full reload of the derivation cases; then the log changes as
listed below, and each strategy runs from that same start with the bookmark and the
queue start at minute 50.
"""

import collections

import pytest
from helpers import events_df, minute, seeded_store, spark_bag, write_tables
from pyspark.sql import functions as F
from test_derivation_cases import CASES

from statewright.functions.timestamps import bookmark_text
from statewright.operators import derive
from statewright.operators.control import bookmark_value
from statewright.plans import refresh
from statewright.plans.occupancy import is_onsite

CHANGES = {
    1: "L1@60",    # departure goes from NULL to a value
    2: "xL1@60",   # departure goes from a value to NULL
    3: "A2@60",    # gains a live arrival
    4: "xA1@60",   # loses its only arrival
    6: "L1@45",    # late event, dated before the bookmark
    7: "L1@50",    # at the bookmark: strict against inclusive bound
    10: "L1@60",   # no arrival and not stored
    15: "A1@60",   # new widget
}
# Widget 9's events are all removed; widget 5 and widgets 11-14 do not change.

UNTOUCHED = {5, 11, 12, 13, 14}
R2 = {1: "update", 2: "update", 3: "insert", 4: "delete", 6: "update", 7: "update", 9: "keep", 15: "insert"} | {
    w: "update" for w in UNTOUCHED}
R3 = R2 | {w: "unchanged" for w in UNTOUCHED}
R4 = {1: "update", 2: "update", 3: "insert", 4: "delete", 6: "keep", 7: "keep", 9: "keep", 15: "insert"} | {
    w: "keep" for w in UNTOUCHED}
Q4 = R4 | {7: "update"}


@pytest.fixture()
def store(spark, scratch):
    base = events_df(spark, CASES)
    stored = derive.widget_state(base).where("arrival_date IS NOT NULL")
    log = base.where("widget_id <> 9").unionByName(events_df(spark, CHANGES))
    params = [("WidgetLastLoadDate", bookmark_text(minute(50))), ("WidgetLoadInitialDate", "1/1/1900")]
    tables = write_tables(spark, f"{scratch}/tables", events=log, state=stored, queue=[], params=params)
    return seeded_store(spark, f"{scratch}/store", tables, state="widget_state", log="widget_events",
                        queue="refresh_queue", params="load_params")


def actions(outcome):
    return {r.widget_id: r.action for r in outcome.rows.collect()}


def test_full_reload(store):
    state, written = refresh.refresh_full(store)
    assert written == 11 and state.count() == 11
    assert 9 not in {r.widget_id for r in state.collect()}


def test_unconditional_merge(store):
    outcome = refresh.merge_picked(store, None, changed_only=False)
    assert actions(outcome) == R2 and outcome.affected == 12
    assert store.state.read().count() == 12


def test_changed_rows_merge(store):
    outcome = refresh.merge_picked(store, None)
    assert actions(outcome) == R3 and outcome.affected == 7
    assert store.state.read().count() == 12
    # A second run finds nothing left to change.
    again = refresh.merge_picked(store, None)
    assert again.affected == 0


def test_time_filtered_merge(store):
    outcome = refresh.merge_since(store, minute(50))
    assert actions(outcome) == R4 and outcome.affected == 5
    assert store.state.read().count() == 12


def test_bookmarked_refresh_and_replay(store):
    now = minute(100)
    first = refresh.refresh_checkpointed(store, now)
    assert actions(first) == R4 and first.affected == 5
    assert bookmark_value(store.params.read()) == now
    # Nothing happened since: the next run picks nothing and writes no state.
    second = refresh.refresh_checkpointed(store, minute(110))
    assert second.affected == 0 and second.version is None


def test_audited_refresh_records_each_run(store):
    first = refresh.refresh_checkpointed(store, minute(100), audit=True)
    refresh.refresh_checkpointed(store, minute(110), audit=True)
    runs = sorted(store.audit.read().collect(), key=lambda r: r.run_at)
    assert [(r.run_at, r.since) for r in runs] == [(minute(100), minute(50)), (minute(110), minute(100))]
    # Counted by hand from the labelled rows the first run wrote.
    by_action = collections.Counter(actions(first).values())
    one = runs[0]
    assert (one.inserted, one.updated, one.unchanged, one.deleted, one.kept) == tuple(
        by_action[a] for a in ("insert", "update", "unchanged", "delete", "keep"))
    assert one.affected == 5 and one.state_version == first.version
    two = runs[1]
    assert two.state_version is None and two.affected == 0 and two.kept == store.state.read().count()


def test_stop_before_the_bookmark_moves(store):
    refresh.merge_since(store, bookmark_value(store.params.read()))
    after_stop = spark_bag(store.state.read())
    rerun = refresh.refresh_checkpointed(store, minute(100))
    assert rerun.counts.get("insert", 0) == rerun.counts.get("delete", 0) == rerun.counts.get("update", 0) == 0
    assert spark_bag(store.state.read()) == after_stop


def test_missing_bookmark_picks_nothing(store):
    store.params.write(store.params.read().where("key_name <> 'WidgetLastLoadDate'"))
    outcome = refresh.refresh_checkpointed(store, minute(100))
    assert set(actions(outcome).values()) == {"keep"}
    assert bookmark_value(store.params.read()) == minute(100)


def test_initial_bookmark_equals_changed_rows_merge(store):
    outcome = refresh.refresh_checkpointed_initial(store, minute(100))
    assert actions(outcome) == R3


def test_single_key_merge(store):
    outcome = refresh.merge_picked(store, F.col("widget_id") == F.lit(4))
    assert actions(outcome) == {w: "keep" for w in R4 if w not in (3, 15)} | {4: "delete"}


def test_single_widget_merge_reads_its_bucket(store):
    # Once the log is compacted into buckets, one widget's refresh reads its bucket only.
    store.log.compact()
    outcome = refresh.merge_widget(store, 4)
    assert actions(outcome) == {w: "keep" for w in R4 if w not in (3, 15)} | {4: "delete"}
    store.log.append(events_df(store.spark, {3: "A3@70"}))
    again = refresh.merge_widget(store, 3)
    assert actions(again)[3] == "insert"
    assert {r.last_trip_id for r in store.state.read().where("widget_id = 3").collect()} == {3}


def test_stored_count_equals_live_count_after_reload(store):
    refresh.refresh_full(store)
    live = derive.widget_state(store.log.read(), ties="all").where(is_onsite()).count()
    assert store.state.read().where("departure_date IS NULL").count() == live


def test_close_single_event_trips(store):
    appended, outcome = refresh.close_single_event_trips(store, minute(200), n=3)
    rows = appended.collect()
    assert len(rows) == 3
    assert all(r.event_type_id == 3 and r.event_date == minute(200) for r in rows)
    singles_before = {(r.widget_id, r.trip_id) for r in derive.single_event_trips(
        store.log.read(0)).collect()}
    assert {(r.widget_id, r.trip_id) for r in rows} <= singles_before
    assert outcome.affected >= 1


def test_audit_of_a_daily_replay_chains_its_runs(spark, data_dir):
    from statewright.plans import maintenance

    tables = f"{data_dir}/sf0.001"
    runs = sorted(maintenance.refresh_audit_log(spark, tables).collect(), key=lambda r: r.run_at)
    assert [r.run_at.day for r in runs] == [25, 26, 27, 28, 29, 30, 31, 1]
    assert all(b.since == a.run_at for a, b in zip(runs, runs[1:]))
    stored = spark.read.parquet(f"{tables}/widget_state.parquet").count()
    for run in runs:
        # Every stored row is labelled once, and inserts and deletes move the count.
        assert run.updated + run.unchanged + run.deleted + run.kept == stored
        assert run.affected == run.inserted + run.updated + run.deleted
        stored += run.inserted - run.deleted
    assert stored == maintenance.replay_daily_refresh(spark, tables).count()
