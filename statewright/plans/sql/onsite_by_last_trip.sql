SELECT last_trip_id, count(*) AS widgets, count(*) FILTER (WHERE departure_date IS NULL) AS onsite
FROM widget_state GROUP BY last_trip_id
