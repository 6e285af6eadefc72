SELECT * FROM widget_state
WHERE arrival_date >= TIMESTAMP '2025-03-01 00:00:00' AND arrival_date < TIMESTAMP '2025-03-08 00:00:00'
