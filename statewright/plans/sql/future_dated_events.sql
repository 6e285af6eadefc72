SELECT widget_id, event_type_id, trip_id, event_date, recorded_at,
    epoch_us(event_date) - epoch_us(recorded_at) AS lead_us
FROM widget_events
WHERE event_date IS NOT NULL AND event_date > recorded_at
