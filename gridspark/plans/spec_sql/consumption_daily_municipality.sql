SELECT day, municipality_code, consumption_kwh FROM consumption_daily_municipality
