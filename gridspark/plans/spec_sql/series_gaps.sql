WITH covered AS (
  SELECT 'spot_prices' AS table_name, price_area AS series, ts,
         CASE WHEN ts >= TIMESTAMP '2025-10-01' THEN 15 ELSE 60 END AS step
  FROM spot_prices WHERE price_dkk_kwh IS NOT NULL
  UNION ALL SELECT 'production_forecasts', price_area, ts, 60 FROM production_forecasts
  WHERE coalesce(wind_onshore_mw, wind_offshore_mw, solar_mw) IS NOT NULL
  UNION ALL SELECT 'co2_emissions', price_area, ts, 5 FROM co2_emissions WHERE co2_g_per_kwh IS NOT NULL
  UNION ALL SELECT DISTINCT 'private_consumption', CAST(municipality_code AS VARCHAR), ts, 60
  FROM private_consumption WHERE consumption_kwh IS NOT NULL
), span AS (
  SELECT table_name, series, ts + to_minutes(step) AS gap_start,
         lead(ts) OVER (PARTITION BY table_name, series ORDER BY ts) AS gap_end
  FROM covered WHERE epoch(ts)::BIGINT % (step * 60) = 0
), hole AS (SELECT * FROM span WHERE gap_end > gap_start)
SELECT table_name, series, gap_start, gap_end, CAST(CASE table_name
  WHEN 'co2_emissions' THEN date_diff('minute', gap_start, gap_end) // 5
  WHEN 'spot_prices' THEN
    greatest(0, date_diff('minute', gap_start, least(gap_end, TIMESTAMP '2025-10-01'))) // 60
    + greatest(0, date_diff('minute', greatest(gap_start, TIMESTAMP '2025-10-01'), gap_end)) // 15
  ELSE date_diff('minute', gap_start, gap_end) // 60 END AS BIGINT) AS missing
FROM hole
