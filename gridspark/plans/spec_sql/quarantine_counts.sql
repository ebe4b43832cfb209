WITH r AS (
  SELECT 'spot_price_feed' AS feed, load_id,
         CASE WHEN try_strptime(substr(HourUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
              WHEN PriceArea IS NULL THEN 'null_area'
              WHEN try_strptime(substr(HourUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') >= TIMESTAMP '2025-10-01' THEN 'wrong_side' END AS reason
  FROM spot_price_feed
  UNION ALL
  SELECT 'day_ahead_price_feed', load_id,
         CASE WHEN try_strptime(substr(TimeUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
              WHEN PriceArea IS NULL THEN 'null_area'
              WHEN try_strptime(substr(TimeUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') < TIMESTAMP '2025-10-01' THEN 'wrong_side' END
  FROM day_ahead_price_feed
  UNION ALL
  SELECT 'production_forecast_feed', load_id,
         CASE WHEN try_strptime(substr(HourUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
              WHEN PriceArea IS NULL THEN 'null_area'
              WHEN ForecastType IS NULL OR ForecastType NOT IN ('Onshore Wind', 'Offshore Wind', 'Solar') THEN 'unknown_type' END
  FROM production_forecast_feed
  UNION ALL
  SELECT 'co2_feed', load_id,
         CASE WHEN try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
              WHEN PriceArea IS NULL THEN 'null_area' END
  FROM co2_feed
  UNION ALL
  SELECT 'consumption_feed', load_id,
         CASE WHEN try_strptime(substr(TimeUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
              WHEN MunicipalityCode IS NULL THEN 'null_municipality'
              WHEN HousingCategory IS NULL THEN 'null_housing'
              WHEN HeatingCategory IS NULL THEN 'null_heating' END
  FROM consumption_feed
)
SELECT feed, load_id, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2, 3
