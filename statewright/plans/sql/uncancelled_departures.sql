SELECT widget_id, trip_id, event_date AS departure_date FROM judged_events WHERE stands AND event_type_id = 3
