SELECT 'widget_id' AS column_name, count(*) FILTER (widget_id IS NULL) AS nulls FROM latest_state_with_ties
UNION ALL
SELECT 'last_trip_id' AS column_name, count(*) FILTER (last_trip_id IS NULL) AS nulls FROM latest_state_with_ties
UNION ALL
SELECT 'last_event_date' AS column_name, count(*) FILTER (last_event_date IS NULL) AS nulls FROM latest_state_with_ties
UNION ALL
SELECT 'arrival_date' AS column_name, count(*) FILTER (arrival_date IS NULL) AS nulls FROM latest_state_with_ties
