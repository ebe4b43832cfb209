SELECT ts, price_area, co2_g_per_kwh, created_at FROM co2_emissions
