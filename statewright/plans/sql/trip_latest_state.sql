SELECT * FROM trip_times
