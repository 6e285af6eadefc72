SELECT widget_id, arrival_date, CAST(count(*) AS INTEGER) AS trips, CAST(count(*) FILTER (stands) AS INTEGER) AS live_trips
FROM tied_arrivals
GROUP BY widget_id, arrival_date
HAVING count(*) >= 2
