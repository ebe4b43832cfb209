SELECT day, price_area, avg_co2, min_co2, max_co2 FROM co2_daily
