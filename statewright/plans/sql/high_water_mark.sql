SELECT max(event_date) AS high_water_mark FROM valid_events
