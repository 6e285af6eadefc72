SELECT * FROM outcomes WHERE widget_id IN (FROM refresh_queue) OR widget_id IN (SELECT widget_id FROM latest_state WHERE arrival_date IS NOT NULL AND departure_date IS NULL)
UNION ALL
SELECT *, 'keep' FROM widget_state WHERE NOT (widget_id IN (FROM refresh_queue) OR widget_id IN (SELECT widget_id FROM latest_state WHERE arrival_date IS NOT NULL AND departure_date IS NULL))
