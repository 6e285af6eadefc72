-- Rows of the log that count: complete, of a known type, each once.
valid_events AS (
    SELECT DISTINCT widget_id, event_type_id, trip_id, event_date
    FROM widget_events
    WHERE trip_id IS NOT NULL AND event_date IS NOT NULL AND event_type_id BETWEEN 1 AND 4
),
-- An arrival or departure stands unless its trip has a later cancellation of that side.
judged_events AS (
    SELECT *, event_type_id IN (1, 3) AND event_date >= coalesce(max(event_date) FILTER (event_type_id IN (2, 4)) OVER side, event_date) AS stands
    FROM valid_events
    WINDOW side AS (PARTITION BY widget_id, trip_id, event_type_id > 2)
),
-- The last arrival that stands; of trips arriving together, the greatest.
last_arrivals AS (
    SELECT widget_id, max({'at': event_date, 'trip': trip_id}) AS arrival
    FROM judged_events WHERE stands AND event_type_id = 1
    GROUP BY widget_id
),
latest_state AS (
    SELECT widget_id, arrival.trip AS last_trip_id, max(event_date) AS last_event_date, arrival.at AS arrival_date,
        max(event_date) FILTER (stands AND event_type_id = 3 AND trip_id = arrival.trip) AS departure_date
    FROM judged_events LEFT JOIN last_arrivals USING (widget_id)
    GROUP BY widget_id, arrival
),
trip_times AS (
    SELECT widget_id, trip_id, max(event_date) FILTER (stands AND event_type_id = 1) AS arrival_date,
        max(event_date) FILTER (stands AND event_type_id = 3) AS departure_date, max(event_date) AS last_event_date
    FROM judged_events
    GROUP BY widget_id, trip_id
),
-- Every trip with an arrival at that moment, even one that was cancelled later.
tied_arrivals AS (
    SELECT widget_id, trip_id, event_date AS arrival_date, stands
    FROM judged_events JOIN last_arrivals USING (widget_id)
    WHERE event_type_id = 1 AND event_date = arrival.at
),
latest_state_with_ties AS (
    SELECT s.widget_id, a.trip_id AS last_trip_id, s.last_event_date, a.arrival_date, t.departure_date
    FROM latest_state AS s LEFT JOIN tied_arrivals AS a USING (widget_id)
    LEFT JOIN trip_times AS t ON t.widget_id = a.widget_id AND t.trip_id = a.trip_id
),
-- What refreshing a widget does to its stored row.
outcomes AS (
    SELECT unnest(if(action IN ('delete', 'keep'), stored, fresh)), action
    FROM (
        SELECT fresh, stored, CASE
            WHEN fresh.widget_id IS NULL THEN 'keep'
            WHEN fresh.arrival_date IS NULL THEN if(stored.widget_id IS NULL, NULL, 'delete')
            WHEN stored.widget_id IS NULL THEN 'insert'
            WHEN fresh IS NOT DISTINCT FROM stored THEN 'unchanged'
            ELSE 'update' END AS action
        FROM latest_state AS fresh FULL JOIN widget_state AS stored ON fresh.widget_id = stored.widget_id)
    WHERE action IS NOT NULL
),
bookmark AS (
    SELECT CAST(substr(key_value, 1, 26) AS TIMESTAMP) AS loaded_until FROM load_params WHERE key_name = 'WidgetLastLoadDate'
)
