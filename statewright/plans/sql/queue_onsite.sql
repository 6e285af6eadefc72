SELECT widget_id, false AS newly_added FROM refresh_queue
UNION ALL
SELECT widget_id, true FROM latest_state WHERE arrival_date IS NOT NULL AND departure_date IS NULL AND widget_id NOT IN (FROM refresh_queue)
