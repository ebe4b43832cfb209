SELECT ts, location, wind_speed_100m_ms, shortwave_radiation_wm2, temperature_2m_c, created_at FROM weather_forecasts
