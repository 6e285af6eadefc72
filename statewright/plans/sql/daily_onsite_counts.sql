WITH ev AS (
    SELECT DISTINCT widget_id, event_type_id, trip_id, event_date, CAST(event_date AS DATE) AS day
    FROM widget_events
    WHERE trip_id IS NOT NULL AND event_date IS NOT NULL AND event_type_id IN (1, 2, 3, 4)
),
days AS (
    SELECT CAST(d AS DATE) AS onsite_day
    FROM generate_series(
        CAST((SELECT min(day) FROM ev) AS TIMESTAMP),
        CAST((SELECT max(day) FROM ev) AS TIMESTAMP),
        INTERVAL 1 DAY) AS g(d)
),
seen AS (SELECT d.onsite_day, e.* FROM days AS d JOIN ev AS e ON e.day <= d.onsite_day),
la AS (
    SELECT a.onsite_day, a.widget_id, a.trip_id, a.event_date FROM seen AS a
    WHERE a.event_type_id = 1 AND NOT EXISTS (
        SELECT 1 FROM seen AS c
        WHERE c.onsite_day = a.onsite_day AND c.widget_id = a.widget_id AND c.trip_id = a.trip_id
          AND c.event_type_id = 2 AND c.event_date > a.event_date)
),
ld AS (
    SELECT a.onsite_day, a.widget_id, a.trip_id FROM seen AS a
    WHERE a.event_type_id = 3 AND NOT EXISTS (
        SELECT 1 FROM seen AS c
        WHERE c.onsite_day = a.onsite_day AND c.widget_id = a.widget_id AND c.trip_id = a.trip_id
          AND c.event_type_id = 4 AND c.event_date > a.event_date)
),
best AS (SELECT onsite_day, widget_id, max(event_date) AS t FROM la GROUP BY onsite_day, widget_id),
win AS (
    SELECT l.onsite_day, l.widget_id, max(l.trip_id) AS trip_id
    FROM la AS l JOIN best AS b ON b.onsite_day = l.onsite_day AND b.widget_id = l.widget_id AND l.event_date = b.t
    GROUP BY l.onsite_day, l.widget_id
),
onsite AS (
    SELECT w.onsite_day, count(*) AS n FROM win AS w
    WHERE NOT EXISTS (
        SELECT 1 FROM ld AS d
        WHERE d.onsite_day = w.onsite_day AND d.widget_id = w.widget_id AND d.trip_id = w.trip_id)
    GROUP BY w.onsite_day
)
SELECT days.onsite_day, coalesce(onsite.n, 0) AS onsite
FROM days LEFT JOIN onsite ON onsite.onsite_day = days.onsite_day
