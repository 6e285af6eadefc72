WITH known AS (
    SELECT DISTINCT widget_id, event_type_id, trip_id, event_date
    FROM widget_events SEMI JOIN valid_events USING (widget_id, event_type_id, trip_id, event_date)
    WHERE recorded_at <= TIMESTAMP '2025-03-24 06:00:00'
),
judged AS (
    SELECT *, event_type_id IN (1, 3) AND event_date >= coalesce(max(event_date) FILTER (event_type_id IN (2, 4)) OVER side, event_date) AS stands
    FROM known
    WINDOW side AS (PARTITION BY widget_id, trip_id, event_type_id > 2)
),
arrivals AS (
    SELECT widget_id, max({'at': event_date, 'trip': trip_id}) AS arrival FROM judged WHERE stands AND event_type_id = 1 GROUP BY widget_id
)
SELECT widget_id, arrival.trip AS last_trip_id, max(event_date) AS last_event_date, arrival.at AS arrival_date,
    max(event_date) FILTER (stands AND event_type_id = 3 AND trip_id = arrival.trip) AS departure_date
FROM judged LEFT JOIN arrivals USING (widget_id)
GROUP BY widget_id, arrival
