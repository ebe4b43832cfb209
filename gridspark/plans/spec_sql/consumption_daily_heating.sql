SELECT day, heating_category, consumption_kwh FROM consumption_daily_heating
