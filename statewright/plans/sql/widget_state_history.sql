-- The state as of every moment at which a row of the widget reached the log, without those
-- that changed nothing.
WITH valid AS (
  SELECT *
  FROM widget_events
  WHERE trip_id IS NOT NULL AND event_date IS NOT NULL AND event_type_id BETWEEN 1 AND 4
),
moments AS (SELECT DISTINCT widget_id, recorded_at AS moment FROM valid),
trips AS (
  SELECT m.widget_id, m.moment, v.trip_id, max(v.event_date) AS latest,
    max(v.event_date) FILTER (v.event_type_id = 1) AS arrived, max(v.event_date) FILTER (v.event_type_id = 2) AS arrival_void,
    max(v.event_date) FILTER (v.event_type_id = 3) AS departed, max(v.event_date) FILTER (v.event_type_id = 4) AS departure_void
  FROM moments m JOIN valid v ON v.widget_id = m.widget_id AND v.recorded_at <= m.moment
  GROUP BY ALL
),
ordered AS (
  SELECT *, arrived IS NOT NULL AND coalesce(arrived >= arrival_void, true) AS live,
    CASE WHEN coalesce(departed >= departure_void, true) THEN departed END AS departure,
    max(latest) OVER (PARTITION BY widget_id, moment) AS last_event_date
  FROM trips
),
states AS (
  SELECT widget_id, moment, last_event_date, CASE WHEN live THEN trip_id END AS last_trip_id,
    CASE WHEN live THEN arrived END AS arrival_date, CASE WHEN live THEN departure END AS departure_date
  FROM ordered
  QUALIFY row_number() OVER (PARTITION BY widget_id, moment ORDER BY live DESC, arrived DESC, trip_id DESC) = 1
),
changes AS (
  SELECT *, coalesce(
      (last_trip_id, last_event_date, arrival_date, departure_date) IS NOT DISTINCT FROM
      lag((last_trip_id, last_event_date, arrival_date, departure_date)) OVER (PARTITION BY widget_id ORDER BY moment), false) AS same
  FROM states
)
SELECT widget_id, moment AS valid_from, lead(moment) OVER (PARTITION BY widget_id ORDER BY moment) AS valid_to,
  last_trip_id, last_event_date, arrival_date, departure_date
FROM changes WHERE NOT same
