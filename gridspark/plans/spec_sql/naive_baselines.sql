WITH l AS (
  SELECT price_area, hour AS ts, avg_price AS price,
         lag(avg_price, 24) OVER w AS l24, lag(avg_price, 168) OVER w AS l168
  FROM prices_hourly WINDOW w AS (PARTITION BY price_area ORDER BY hour)
)
SELECT price_area, count(*) AS hours_scored, round(avg(abs(price - l24)), 4) AS naive_mae,
       round(avg(abs(price - l168)), 4) AS seasonal_naive_mae
FROM l
WHERE ts >= CAST(date_trunc('month', {AS_OF}) AS DATE) - INTERVAL 24 MONTH
  AND ts < CAST(date_trunc('month', {AS_OF}) AS DATE)
GROUP BY 1
