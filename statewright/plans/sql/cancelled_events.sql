WITH firsts AS (
    SELECT e.widget_id, e.event_type_id, e.trip_id, e.event_date,
        (SELECT min(c.event_date) FROM valid_events AS c
         WHERE c.widget_id = e.widget_id AND c.trip_id = e.trip_id
           AND c.event_type_id = e.event_type_id + 1 AND c.event_date > e.event_date) AS cancelled_at
    FROM valid_events AS e
    WHERE e.event_type_id IN (1, 3)
)
SELECT * FROM firsts WHERE cancelled_at IS NOT NULL
