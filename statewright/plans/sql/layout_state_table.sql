SELECT * FROM widget_state
