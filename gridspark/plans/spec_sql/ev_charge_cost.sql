WITH profile AS (
  SELECT p.price_area, p.local_day, p.hour, p.price, f.wind, f.solar
  FROM (SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) AS local_day, CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', ts))) AS INTEGER) AS hour, avg(price_dkk_kwh) AS price
        FROM spot_prices WHERE price_dkk_kwh IS NOT NULL GROUP BY 1, 2, 3) p
  LEFT JOIN (SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) AS local_day, CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', ts))) AS INTEGER) AS hour,
                    avg(coalesce(wind_onshore_mw, 0) + coalesce(wind_offshore_mw, 0)) AS wind,
                    avg(coalesce(solar_mw, 0)) AS solar
             FROM production_forecasts GROUP BY 1, 2, 3) f USING (price_area, local_day, hour)
), extremes AS (
  SELECT price_area, local_day, avg(price) AS day_avg,
         min(price) AS low, arg_min(hour, (price, hour)) AS low_hour,
         max(price) AS high, arg_min(hour, (-price, hour)) AS high_hour
  FROM profile GROUP BY 1, 2
), series AS (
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
SELECT c.price_area, c.local_day, c.avg_price * 60 AS window_cost, e.high * 60 AS peak_cost, c.avg_price * 60 < 0 AS paid
FROM cheapest c JOIN extremes e USING (price_area, local_day)
