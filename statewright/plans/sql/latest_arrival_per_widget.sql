SELECT widget_id, trip_id, arrival_date FROM tied_arrivals
