SELECT widget_id, last_trip_id, arrival_date FROM latest_state WHERE arrival_date IS NOT NULL AND departure_date IS NULL
