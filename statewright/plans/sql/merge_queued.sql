SELECT * FROM outcomes WHERE widget_id IN (FROM refresh_queue)
UNION ALL
SELECT *, 'keep' FROM widget_state WHERE NOT (widget_id IN (FROM refresh_queue))
