SELECT 'widget_id' AS column_name, count(*) FILTER (WHERE widget_id IS NULL) AS nulls FROM widget_events
UNION ALL
SELECT 'event_type_id' AS column_name, count(*) FILTER (WHERE event_type_id IS NULL) AS nulls FROM widget_events
UNION ALL
SELECT 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS nulls FROM widget_events
UNION ALL
SELECT 'event_date' AS column_name, count(*) FILTER (WHERE event_date IS NULL) AS nulls FROM widget_events
