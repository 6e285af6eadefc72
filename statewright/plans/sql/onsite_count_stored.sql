SELECT count(*) AS onsite FROM widget_state WHERE departure_date IS NULL
