SELECT ts, municipality_code, housing_category, heating_category, consumption_kwh, created_at FROM private_consumption
