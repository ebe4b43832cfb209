WITH series AS (
  SELECT price_area, date_trunc('hour', ts) AS hour, avg(price_dkk_kwh) AS price,
         CAST(timezone('Europe/Copenhagen', timezone('UTC', date_trunc('hour', ts))) AS DATE) AS local_day
  FROM spot_prices WHERE price_dkk_kwh IS NOT NULL GROUP BY 1, 2
), cand AS (
  SELECT price_area, local_day, hour,
         lead(hour, 2) OVER w AS h2,
         avg(price) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS m
  FROM series WINDOW w AS (PARTITION BY price_area, local_day ORDER BY hour)
), cheapest AS (
  SELECT price_area, local_day, hour AS window_start, hour + INTERVAL 3 HOUR AS window_end, avg_price FROM (
    SELECT price_area, local_day, hour, m AS avg_price,
           row_number() OVER (PARTITION BY price_area, local_day ORDER BY m, hour) AS rn
    FROM cand WHERE h2 = hour + INTERVAL 2 HOUR) WHERE rn = 1
)
SELECT price_area, local_day, window_start, window_end, avg_price FROM cheapest
