WITH sw AS (
  SELECT ts, price_area, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, price_area ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM spot_rows) WHERE rn = 1
), cw AS (
  SELECT ts, price_area, fetched_at FROM (
    SELECT try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S') AS ts, PriceArea AS price_area,
           timezone('UTC', fetched_at) AS fetched_at,
           row_number() OVER (PARTITION BY try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S'), PriceArea
                              ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM co2_feed
    WHERE try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AND PriceArea IS NOT NULL)
  WHERE rn = 1
), kw AS (
  SELECT ts, municipality_code, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, municipality_code, housing_category, heating_category
                                 ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM consumption_rows
    WHERE ts IS NOT NULL AND municipality_code IS NOT NULL AND housing_category IS NOT NULL AND heating_category IS NOT NULL)
  WHERE rn = 1
)
SELECT 'prices_daily' AS rollup, CAST(ts AS DATE) AS day, price_area AS grp, count(*) AS late_rows
FROM sw WHERE fetched_at > CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY GROUP BY 2, 3
UNION ALL
SELECT 'co2_daily', CAST(ts AS DATE), price_area, count(*)
FROM cw WHERE fetched_at > CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY GROUP BY 2, 3
UNION ALL
SELECT 'consumption_daily_municipality', CAST(ts AS DATE), CAST(municipality_code AS VARCHAR), count(*)
FROM kw WHERE fetched_at > CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 10 DAY GROUP BY 2, 3
