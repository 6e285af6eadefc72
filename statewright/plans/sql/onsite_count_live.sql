SELECT count(*) AS onsite FROM latest_state_with_ties WHERE arrival_date IS NOT NULL AND departure_date IS NULL
