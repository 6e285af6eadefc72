"""Every job that runs over a folder of tables, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statewright.plans import checks, derivation, estimates, ingest, maintenance, occupancy, strategies
from statewright.plans import queue as queueing

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Derivation and event lists.
    "widget_latest_state": derivation.widget_latest_state,
    "widget_latest_state_max_trip": derivation.widget_latest_state_max_trip,
    "trip_latest_state": derivation.trip_latest_state,
    "last_event_per_widget": derivation.last_event_per_widget,
    "high_water_mark": derivation.high_water_mark,
    "widget_state_as_of": derivation.widget_state_as_of,
    "latest_arrival_per_widget": derivation.latest_arrival_per_widget,
    "latest_departure_per_trip": derivation.latest_departure_per_trip,
    "uncancelled_arrivals": derivation.uncancelled_arrivals,
    "uncancelled_departures": derivation.uncancelled_departures,
    "cancelled_events": derivation.cancelled_events,
    "tied_latest_arrivals": derivation.tied_latest_arrivals,
    "delete_markers": derivation.delete_markers,
    "departures_before_arrival": derivation.departures_before_arrival,
    "widget_history": derivation.widget_history,
    "widget_state_history": derivation.widget_state_history,
    "events_of_type": derivation.events_of_type,
    "events_since": derivation.events_since,
    "single_event_trips": derivation.single_event_trips,
    "dirty_widgets": derivation.dirty_widgets,
    "event_type_counts": derivation.event_type_counts,
    "future_dated_events": derivation.future_dated_events,
    "late_events_missed": derivation.late_events_missed,
    # Checks and audits.
    "check_event_primary_key": checks.check_event_primary_key,
    "check_event_type_foreign_key": checks.check_event_type_foreign_key,
    "check_event_not_null": checks.check_event_not_null,
    "check_state_primary_key": checks.check_state_primary_key,
    "check_state_not_null": checks.check_state_not_null,
    "check_live_state_not_null": checks.check_live_state_not_null,
    "reconcile_state": checks.reconcile_state,
    "orphan_state_rows": checks.orphan_state_rows,
    "queue_stale_keys": checks.queue_stale_keys,
    # Occupancy.
    "onsite_count_stored": occupancy.onsite_count_stored,
    "onsite_count_live": occupancy.onsite_count_live,
    "onsite_widgets": occupancy.onsite_widgets,
    "onsite_count_drift": occupancy.onsite_count_drift,
    "onsite_by_last_trip": occupancy.onsite_by_last_trip,
    "arrivals_between": occupancy.arrivals_between,
    "departures_between": occupancy.departures_between,
    "daily_onsite_counts": occupancy.daily_onsite_counts,
    "peak_onsite_by_day": occupancy.peak_onsite_by_day,
    "onsite_intervals": occupancy.onsite_intervals,
    "onsite_during": occupancy.onsite_during,
    # Loading and layout.
    "bulk_load_events": ingest.bulk_load_events,
    "dedupe_event_log": ingest.dedupe_event_log,
    "layout_event_log": ingest.layout_event_log,
    "layout_state_table": ingest.layout_state_table,
    "event_type_lookup": ingest.event_type_lookup,
    "read_load_bookmark": ingest.read_load_bookmark,
    # Keeping the stored state up to date.
    "refresh_full": maintenance.refresh_full,
    "merge_unconditional": maintenance.merge_unconditional,
    "merge_changed": maintenance.merge_changed,
    "merge_counts": maintenance.merge_counts,
    "merge_since": maintenance.merge_since,
    "merge_since_pruned": maintenance.merge_since_pruned,
    "merge_since_high_water_mark": maintenance.merge_since_high_water_mark,
    "merge_key": maintenance.merge_key,
    "refresh_checkpointed": maintenance.refresh_checkpointed,
    "refresh_checkpointed_initial": maintenance.refresh_checkpointed_initial,
    "close_single_event_trips": maintenance.close_single_event_trips,
    "replay_daily_refresh": maintenance.replay_daily_refresh,
    "refresh_audit_log": maintenance.refresh_audit_log,
    "compare_refresh_strategies": strategies.compare_refresh_strategies,
    # The refresh queue.
    "merge_queued": queueing.merge_queued,
    "onsite_requeue_merge": queueing.onsite_requeue_merge,
    "queue_depth": queueing.queue_depth,
    "queue_state_rows": queueing.queue_state_rows,
    "queue_populate": queueing.queue_populate,
    "queue_onsite": queueing.queue_onsite,
    "queue_drain": queueing.queue_drain,
    "queue_process_all": queueing.queue_process_all,
    "queue_drain_batched": queueing.queue_drain_batched,
    # Estimates.
    "refresh_size_by_start_day": estimates.refresh_size_by_start_day,
    "approx_dirty_widget_count": estimates.approx_dirty_widget_count,
    "estimate_state_drift": estimates.estimate_state_drift,
}
