WITH r AS (
  SELECT load_id, try_strptime(substr(HourUTC, 1, 19), '%Y-%m-%dT%H:%M:%S') AS ts, PriceArea AS a, NULL::VARCHAR AS b, NULL::VARCHAR AS c FROM spot_price_feed
  UNION ALL SELECT load_id, try_strptime(substr(TimeUTC, 1, 19), '%Y-%m-%dT%H:%M:%S'), PriceArea, NULL, NULL FROM day_ahead_price_feed
  UNION ALL SELECT load_id, try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S'), PriceArea, NULL, NULL FROM co2_feed
  UNION ALL SELECT load_id, try_strptime(substr(HourUTC, 1, 19), '%Y-%m-%dT%H:%M:%S'), PriceArea,
                   CASE WHEN ForecastType IN ('Onshore Wind', 'Offshore Wind', 'Solar') THEN ForecastType END, '#' FROM production_forecast_feed
  UNION ALL SELECT load_id, try_strptime(substr(TimeUTC, 1, 19), '%Y-%m-%dT%H:%M:%S'), CAST(MunicipalityCode AS VARCHAR),
                   HousingCategory, coalesce(HeatingCategory, '') || CASE WHEN HeatingCategory IS NULL THEN '#null' ELSE '' END FROM consumption_feed
), v AS (
  SELECT load_id, ts IS NOT NULL AND a IS NOT NULL
         AND (c IS NULL OR (c = '#' AND b IS NOT NULL) OR (c <> '#' AND b IS NOT NULL AND c NOT LIKE '%#null')) AS valid,
         ts, a, b, c FROM r
), m AS (
  SELECT load_id, count(*) AS records, count(*) FILTER (WHERE valid) AS valid,
         count(DISTINCT (ts, a, b, c)) FILTER (WHERE valid) AS distinct_keys
  FROM v GROUP BY 1
)
SELECT l.run_id, l.dataset, l.month, l.status, coalesce(m.records, 0) AS records, coalesce(m.valid, 0) AS valid,
       coalesce(m.distinct_keys, 0) AS distinct_keys
FROM load_runs l LEFT JOIN m ON m.load_id = l.run_id
