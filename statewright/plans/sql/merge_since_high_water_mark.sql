SELECT * FROM outcomes WHERE widget_id IN (SELECT widget_id FROM valid_events WHERE event_date > (SELECT max(event_date) FROM valid_events))
UNION ALL
SELECT *, 'keep' FROM widget_state WHERE NOT (widget_id IN (SELECT widget_id FROM valid_events WHERE event_date > (SELECT max(event_date) FROM valid_events)))
