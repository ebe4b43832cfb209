WITH c AS (
  SELECT 'spot_prices' AS table_name, count(*) AS row_count FROM spot_prices
  UNION ALL SELECT 'production_forecasts', count(*) FROM production_forecasts
  UNION ALL SELECT 'co2_emissions', count(*) FROM co2_emissions
  UNION ALL SELECT 'private_consumption', count(*) FROM private_consumption
)
SELECT table_name, row_count FROM c
UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM c
