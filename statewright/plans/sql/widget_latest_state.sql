SELECT * FROM latest_state_with_ties
