-- Every widget's state at each of its events gives the steps of the on-site count.
WITH valid AS (
  SELECT *
  FROM widget_events
  WHERE trip_id IS NOT NULL AND event_date IS NOT NULL AND event_type_id BETWEEN 1 AND 4
),
moments AS (SELECT DISTINCT widget_id, event_date AS moment FROM valid),
trips AS (
  SELECT m.widget_id, m.moment, v.trip_id, max(v.event_date) AS latest,
    max(v.event_date) FILTER (v.event_type_id = 1) AS arrived, max(v.event_date) FILTER (v.event_type_id = 2) AS arrival_void,
    max(v.event_date) FILTER (v.event_type_id = 3) AS departed, max(v.event_date) FILTER (v.event_type_id = 4) AS departure_void
  FROM moments m JOIN valid v ON v.widget_id = m.widget_id AND v.event_date <= m.moment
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
flags AS (
  SELECT widget_id, moment, (arrival_date IS NOT NULL AND departure_date IS NULL)::int AS onsite FROM states
),
steps AS (
  SELECT moment, onsite - lag(onsite, 1, 0) OVER (PARTITION BY widget_id ORDER BY moment) AS step FROM flags
  UNION ALL
  SELECT unnest(generate_series(min(event_date)::date, max(event_date)::date, INTERVAL 1 DAY))::timestamp, 0 FROM valid
),
counts AS (SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS onsite FROM steps GROUP BY moment)
SELECT moment::date AS onsite_day, max(onsite)::bigint AS peak, arg_min(moment, (-onsite, moment)) AS peak_at
FROM counts GROUP BY 1
