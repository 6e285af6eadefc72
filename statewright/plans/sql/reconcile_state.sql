SELECT widget_id, issue, if(issue = 'differs', list_filter([
        if(s.last_trip_id IS DISTINCT FROM t.last_trip_id, 'last_trip_id', NULL),
        if(s.last_event_date IS DISTINCT FROM t.last_event_date, 'last_event_date', NULL),
        if(s.arrival_date IS DISTINCT FROM t.arrival_date, 'arrival_date', NULL),
        if(s.departure_date IS DISTINCT FROM t.departure_date, 'departure_date', NULL)
    ], lambda name: name IS NOT NULL), []) AS differing
FROM (SELECT widget_id, CASE action WHEN 'insert' THEN 'missing' WHEN 'keep' THEN 'no_events' WHEN 'delete' THEN 'no_arrival' ELSE 'differs' END AS issue
      FROM outcomes WHERE action <> 'unchanged')
LEFT JOIN latest_state AS s USING (widget_id) LEFT JOIN widget_state AS t USING (widget_id)
