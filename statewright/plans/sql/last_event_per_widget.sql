SELECT widget_id, max(event_date) AS last_event_date FROM valid_events GROUP BY widget_id
