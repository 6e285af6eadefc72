SELECT q.widget_id, EXISTS (SELECT 1 FROM widget_events AS e WHERE e.widget_id = q.widget_id) AS has_any_row
FROM refresh_queue AS q
WHERE NOT EXISTS (SELECT 1 FROM valid_events WHERE valid_events.widget_id = q.widget_id)
