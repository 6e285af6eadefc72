WITH w AS (
    SELECT event_type_id, trip_id, event_date, min(recorded_at) AS first_recorded_at
    FROM widget_events
    WHERE widget_id = 1000777 AND trip_id IS NOT NULL AND event_date IS NOT NULL AND event_type_id IN (1, 2, 3, 4)
    GROUP BY event_type_id, trip_id, event_date
)
SELECT e.event_type_id, e.trip_id, e.event_date,
    CASE WHEN e.event_type_id IN (1, 3) THEN NOT EXISTS (
        SELECT 1 FROM w AS c
        WHERE c.trip_id = e.trip_id AND c.event_type_id = e.event_type_id + 1 AND c.event_date > e.event_date)
    END AS live,
    e.first_recorded_at
FROM w AS e
