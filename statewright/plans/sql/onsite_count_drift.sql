SELECT stored_onsite, live_onsite, stored_onsite - live_onsite AS difference
FROM (SELECT count(*) AS stored_onsite FROM widget_state WHERE departure_date IS NULL),
    (SELECT count(*) AS live_onsite FROM latest_state_with_ties WHERE arrival_date IS NOT NULL AND departure_date IS NULL)
