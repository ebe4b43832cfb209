WITH s AS (
  SELECT price_area, ts, 'onshore' AS source, wind_onshore_mw AS mw FROM production_forecasts
  UNION ALL SELECT price_area, ts, 'offshore', wind_offshore_mw FROM production_forecasts
  UNION ALL SELECT price_area, ts, 'solar', solar_mw FROM production_forecasts
)
SELECT s.price_area, CAST(date_trunc('month', s.ts) AS DATE) AS month, s.source, sum(s.mw) AS mwh,
       sum(s.mw * h.avg_spot_mwh) / nullif(sum(s.mw), 0) AS capture_price, avg(h.avg_spot_mwh) AS base_price
FROM s JOIN prices_hourly h ON h.price_area = s.price_area AND h.hour = s.ts
WHERE s.mw IS NOT NULL AND h.avg_spot_mwh IS NOT NULL
GROUP BY 1, 2, 3
