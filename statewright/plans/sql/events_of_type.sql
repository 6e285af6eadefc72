SELECT DISTINCT widget_id, trip_id, event_date FROM valid_events WHERE event_type_id = 3
