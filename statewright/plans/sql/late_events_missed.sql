WITH b AS (SELECT (SELECT CAST(substr(key_value, 1, 26) AS TIMESTAMP) FROM load_params WHERE key_name = 'WidgetLastLoadDate') AS b),
e AS (
    SELECT widget_id, event_type_id, trip_id, event_date, min(recorded_at) AS recorded_at
    FROM widget_events WHERE trip_id IS NOT NULL AND event_date IS NOT NULL AND event_type_id IN (1, 2, 3, 4)
    GROUP BY widget_id, event_type_id, trip_id, event_date
)
SELECT e.* FROM e, b
WHERE e.event_date <= b.b AND e.recorded_at > b.b
  AND NOT EXISTS (SELECT 1 FROM e AS n WHERE n.widget_id = e.widget_id AND n.event_date > b.b)
