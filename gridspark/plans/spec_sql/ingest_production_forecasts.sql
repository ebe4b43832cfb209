SELECT ts, price_area, wind_onshore_mw, wind_offshore_mw, solar_mw, created_at FROM production_forecasts
