SELECT day, price_area, avg_price,
       avg(avg_price) OVER (PARTITION BY price_area ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_price_7d
FROM prices_daily
