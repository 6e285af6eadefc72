SELECT * FROM latest_state WHERE arrival_date IS NOT NULL
