SELECT widget_id, count(*) AS row_count FROM widget_state GROUP BY widget_id HAVING count(*) > 1
