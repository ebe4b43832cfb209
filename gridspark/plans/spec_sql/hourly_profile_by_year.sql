SELECT price_area, CAST(year(timezone('Europe/Copenhagen', timezone('UTC', hour))) AS INTEGER) AS year,
       CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', hour))) AS INTEGER) AS hour_of_day,
       avg(avg_price) AS avg_price
FROM prices_hourly GROUP BY 1, 2, 3
