SELECT day, price_area, avg_co2,
       avg(avg_co2) OVER (PARTITION BY price_area ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_co2_7d
FROM co2_daily
