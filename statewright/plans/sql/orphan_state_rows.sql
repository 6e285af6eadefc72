SELECT * FROM widget_state AS t
WHERE NOT EXISTS (SELECT 1 FROM widget_events AS e WHERE e.widget_id = t.widget_id)
