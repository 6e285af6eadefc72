SELECT event_type_id, event_type_code, event_type_desc,
    CASE event_type_id WHEN 1 THEN 'arrival' WHEN 2 THEN 'arrival_cancel'
        WHEN 3 THEN 'departure' WHEN 4 THEN 'departure_cancel' END AS meaning
FROM event_types
