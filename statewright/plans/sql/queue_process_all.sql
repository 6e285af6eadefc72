SELECT * FROM outcomes WHERE widget_id IN (FROM refresh_queue) OR widget_id IN (SELECT widget_id FROM valid_events WHERE event_date >= TIMESTAMP '2025-03-31 00:00:00')
UNION ALL
SELECT *, 'keep' FROM widget_state WHERE NOT (widget_id IN (FROM refresh_queue) OR widget_id IN (SELECT widget_id FROM valid_events WHERE event_date >= TIMESTAMP '2025-03-31 00:00:00'))
