SELECT widget_id, trip_id, min(event_type_id) AS event_type_id, min(event_date) AS event_date
FROM valid_events GROUP BY widget_id, trip_id HAVING count(*) = 1
