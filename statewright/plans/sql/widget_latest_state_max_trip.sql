SELECT * FROM latest_state
