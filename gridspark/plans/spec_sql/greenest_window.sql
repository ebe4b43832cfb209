WITH series AS (
  SELECT price_area, date_trunc('hour', ts) AS hour, avg(price_dkk_kwh) AS price,
         CAST(timezone('Europe/Copenhagen', timezone('UTC', date_trunc('hour', ts))) AS DATE) AS local_day
  FROM spot_prices WHERE price_dkk_kwh IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT s.price_area, s.local_day, s.hour,
         coalesce(coalesce(f.wind_onshore_mw, 0) + coalesce(f.wind_offshore_mw, 0) + coalesce(f.solar_mw, 0), 0) AS mw
  FROM series s LEFT JOIN production_forecasts f ON f.price_area = s.price_area AND f.ts = s.hour
  WHERE (s.price_area, s.local_day) IN (SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) FROM production_forecasts)
), cand AS (
  SELECT price_area, local_day, hour, lead(hour, 2) OVER w AS h2,
         avg(mw) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS m
  FROM g WINDOW w AS (PARTITION BY price_area, local_day ORDER BY hour)
)
SELECT price_area, local_day, hour AS window_start, hour + INTERVAL 3 HOUR AS window_end, m AS renewable_mw FROM (
  SELECT *, row_number() OVER (PARTITION BY price_area, local_day ORDER BY m DESC, hour) AS rn
  FROM cand WHERE h2 = hour + INTERVAL 2 HOUR) WHERE rn = 1
