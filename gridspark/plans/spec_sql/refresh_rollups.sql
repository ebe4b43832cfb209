WITH p AS (SELECT {AS_OF} AS r2, {AS_OF} - INTERVAL 5 DAY AS r1),
at_r1 AS (
  SELECT ts, price_area, spot_price_dkk_mwh / 1000.0 * 1.25 AS price FROM (
    SELECT s.*, row_number() OVER (PARTITION BY ts, price_area ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM spot_rows s, p WHERE s.fetched_at <= p.r1) WHERE rn = 1
), at_r2 AS (
  SELECT ts, price_area, spot_price_dkk_mwh / 1000.0 * 1.25 AS price FROM (
    SELECT s.*, row_number() OVER (PARTITION BY ts, price_area ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM spot_rows s, p WHERE s.fetched_at <= p.r2) WHERE rn = 1
), d1 AS (
  SELECT CAST(ts AS DATE) AS day, price_area, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
  FROM at_r1 GROUP BY 1, 2
), d2 AS (
  SELECT CAST(ts AS DATE) AS day, price_area, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
  FROM at_r2 GROUP BY 1, 2
)
SELECT d1.* FROM d1, p
WHERE NOT (CAST(d1.day AS TIMESTAMP) >= p.r2 - INTERVAL 3 DAY AND CAST(d1.day AS TIMESTAMP) < p.r2 - INTERVAL 1 HOUR)
UNION ALL
SELECT d2.* FROM d2, p
WHERE CAST(d2.day AS TIMESTAMP) >= p.r2 - INTERVAL 3 DAY AND CAST(d2.day AS TIMESTAMP) < p.r2 - INTERVAL 1 HOUR
