SELECT widget_id, trip_id, arrival_date AS onsite_from, departure_date AS onsite_until,
    departure_date IS NULL AS still_onsite
FROM trip_times
WHERE arrival_date IS NOT NULL AND (departure_date IS NULL OR departure_date > arrival_date)
