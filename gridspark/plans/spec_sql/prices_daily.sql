SELECT day, price_area, avg_price, min_price, max_price FROM prices_daily
