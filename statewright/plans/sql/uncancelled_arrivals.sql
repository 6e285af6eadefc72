SELECT widget_id, trip_id, event_date AS arrival_date FROM judged_events WHERE stands AND event_type_id = 1
