SELECT hour, price_area, avg_price, avg_spot_mwh FROM prices_hourly
