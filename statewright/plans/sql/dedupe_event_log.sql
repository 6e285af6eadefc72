SELECT widget_id, event_type_id, trip_id, event_date, recorded_at, count(*) AS copies
FROM widget_events
GROUP BY widget_id, event_type_id, trip_id, event_date, recorded_at
