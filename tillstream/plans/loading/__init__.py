"""Jobs that load exports and historical data into validated, typed tables."""
