SELECT widget_id, trip_id, departure_date FROM trip_times WHERE departure_date IS NOT NULL
