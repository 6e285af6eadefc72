SELECT widget_id, last_trip_id, arrival_date, departure_date FROM latest_state WHERE departure_date < arrival_date
