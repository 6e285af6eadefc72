SELECT * FROM latest_state WHERE widget_id IN (FROM refresh_queue)
