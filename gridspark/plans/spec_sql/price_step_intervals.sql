WITH r AS (
  SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) AS local_day, ts,
         price_dkk_kwh AS price
  FROM spot_prices
)
SELECT price_area, local_day, ts AS start,
       coalesce(lead(ts) OVER w, ts + (ts - lag(ts) OVER w), ts + INTERVAL 1 HOUR) AS "end",
       price
FROM r
WINDOW w AS (PARTITION BY price_area, local_day ORDER BY ts)
