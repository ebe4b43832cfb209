SELECT CAST(date_trunc('month', hour) AS DATE) AS month, price_area, count(*) AS negative_hours
FROM prices_hourly WHERE avg_spot_mwh < 0 GROUP BY 1, 2
