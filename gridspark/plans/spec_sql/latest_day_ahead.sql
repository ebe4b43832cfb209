WITH newest AS (
  SELECT CAST(timezone('Europe/Copenhagen', timezone('UTC', max(ts))) AS DATE) AS d FROM spot_prices
)
SELECT ts, price_area, price_dkk_kwh AS price
FROM spot_prices, newest
WHERE ts >= timezone('UTC', timezone('Europe/Copenhagen', CAST(newest.d AS TIMESTAMP)))
  AND ts < timezone('UTC', timezone('Europe/Copenhagen', CAST(newest.d + INTERVAL 1 DAY AS TIMESTAMP)))
