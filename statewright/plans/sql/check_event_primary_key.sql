SELECT widget_id, event_type_id, trip_id, event_date, count(*) AS row_count,
    count(DISTINCT recorded_at) + max(CASE WHEN recorded_at IS NULL THEN 1 ELSE 0 END) AS distinct_rows
FROM widget_events
GROUP BY widget_id, event_type_id, trip_id, event_date
HAVING count(*) > 1
