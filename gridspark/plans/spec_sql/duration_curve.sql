SELECT price_area,
       row_number() OVER (PARTITION BY price_area ORDER BY avg_price DESC) AS position,
       avg_price,
       row_number() OVER (PARTITION BY price_area ORDER BY avg_price DESC) * 100.0
         / count(*) OVER (PARTITION BY price_area) AS pct
FROM prices_hourly
WHERE avg_price IS NOT NULL AND hour >= {AS_OF} - INTERVAL 12 MONTH
