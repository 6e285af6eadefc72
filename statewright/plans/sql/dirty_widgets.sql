SELECT widget_id, count(*) AS events FROM valid_events WHERE event_date >= TIMESTAMP '2025-03-31 00:00:00' GROUP BY widget_id
