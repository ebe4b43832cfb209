SELECT ts, location, wind_prev_day1_ms FROM weather_previous_run
