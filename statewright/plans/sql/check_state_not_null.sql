SELECT 'widget_id' AS column_name, count(*) FILTER (WHERE widget_id IS NULL) AS nulls FROM widget_state
UNION ALL
SELECT 'last_trip_id' AS column_name, count(*) FILTER (WHERE last_trip_id IS NULL) AS nulls FROM widget_state
UNION ALL
SELECT 'last_event_date' AS column_name, count(*) FILTER (WHERE last_event_date IS NULL) AS nulls FROM widget_state
UNION ALL
SELECT 'arrival_date' AS column_name, count(*) FILTER (WHERE arrival_date IS NULL) AS nulls FROM widget_state
