WITH rows_per_type AS (
    SELECT event_type_id, count(*) AS row_count FROM widget_events GROUP BY event_type_id
),
distinct_per_type AS (
    SELECT event_type_id, count(*) AS events
    FROM (SELECT DISTINCT event_type_id, widget_id, trip_id, event_date FROM widget_events) AS d
    GROUP BY event_type_id
)
SELECT r.event_type_id, t.event_type_code, r.row_count, d.events
FROM rows_per_type AS r
JOIN distinct_per_type AS d ON d.event_type_id = r.event_type_id
LEFT JOIN event_types AS t ON t.event_type_id = r.event_type_id
