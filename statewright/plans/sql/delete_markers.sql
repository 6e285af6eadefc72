SELECT widget_id, last_event_date, widget_id IN (SELECT widget_id FROM widget_state) AS stored
FROM latest_state WHERE arrival_date IS NULL
