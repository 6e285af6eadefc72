-- A widget's stored row is that of the last daily run that picked it, over the log known then.
WITH runs AS (
    SELECT run_at, lag(run_at, 1, (FROM bookmark)) OVER (ORDER BY run_at) AS loaded_until
    FROM generate_series(TIMESTAMP '2025-03-25', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) AS days(run_at)
),
recorded AS (SELECT * FROM widget_events SEMI JOIN valid_events USING (widget_id, event_type_id, trip_id, event_date)),
picked AS (
    SELECT widget_id, max(run_at) AS run_at
    FROM recorded JOIN runs ON recorded_at <= run_at AND event_date > loaded_until
    GROUP BY widget_id
),
known AS (
    SELECT DISTINCT widget_id, event_type_id, trip_id, event_date
    FROM recorded JOIN picked USING (widget_id) WHERE recorded_at <= run_at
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
FROM judged JOIN arrivals USING (widget_id)
GROUP BY widget_id, arrival
UNION ALL
SELECT * FROM widget_state ANTI JOIN picked USING (widget_id)
