SELECT widget_id, count(*) AS trips_onsite, min(arrival_date) AS first_onsite_from
FROM trip_times
WHERE arrival_date IS NOT NULL
  AND NOT (departure_date IS NOT NULL AND departure_date <= arrival_date)
  AND arrival_date < TIMESTAMP '2025-03-08 00:00:00'
  AND (departure_date IS NULL OR departure_date > TIMESTAMP '2025-03-01 00:00:00')
GROUP BY widget_id
