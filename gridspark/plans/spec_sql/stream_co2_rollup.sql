WITH v AS (
  SELECT try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S') AS ts, PriceArea AS price_area,
         CO2Emission AS co2, timezone('UTC', fetched_at) AS fetched_at, load_id, record_no
  FROM co2_feed
  WHERE try_strptime(substr(Minutes5UTC, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AND PriceArea IS NOT NULL
), loads AS (
  SELECT fetched_at, load_id, max(ts) AS max_ts FROM v GROUP BY 1, 2
), marks AS (
  SELECT fetched_at, load_id,
         max(max_ts) OVER (ORDER BY fetched_at, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 DAY AS wm
  FROM loads
), kept AS (
  SELECT v.* FROM v JOIN marks m USING (fetched_at, load_id)
  WHERE m.wm IS NULL OR v.ts >= m.wm
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, price_area ORDER BY fetched_at, load_id, record_no) AS rn FROM kept)
  WHERE rn = 1
)
SELECT date_trunc('hour', ts) AS hour, price_area, avg(co2) AS avg_co2, count(*) AS samples
FROM firsts GROUP BY 1, 2
