SELECT event_type_id, count(*) AS row_count, count(DISTINCT widget_id) AS widgets
FROM widget_events AS e
WHERE NOT EXISTS (SELECT 1 FROM event_types AS t WHERE t.event_type_id = e.event_type_id)
GROUP BY event_type_id
