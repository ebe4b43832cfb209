WITH p AS (SELECT {AS_OF} AS now, {AS_OF} - INTERVAL 2 DAY AS r),
merged_at AS (
  SELECT s.*, p.now, p.r FROM spot_rows s, p
), stored AS (
  SELECT ts, price_area, spot_price_dkk_mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, price_area ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM merged_at WHERE fetched_at <= r) WHERE rn = 1
), live AS (
  SELECT ts, price_area, spot_price_dkk_mwh FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, price_area ORDER BY fetched_at DESC, load_id DESC, record_no DESC) AS rn
    FROM merged_at WHERE fetched_at <= now) WHERE rn = 1
), wm AS (SELECT date_trunc('hour', r - INTERVAL 1 HOUR) AS w FROM p)
SELECT date_trunc('hour', ts) AS hour, price_area, avg(spot_price_dkk_mwh / 1000.0 * 1.25) AS avg_price,
       avg(spot_price_dkk_mwh) AS avg_spot_mwh
FROM stored WHERE date_trunc('hour', ts) < (SELECT w FROM wm) GROUP BY 1, 2
UNION ALL
SELECT date_trunc('hour', ts), price_area, avg(spot_price_dkk_mwh / 1000.0 * 1.25), avg(spot_price_dkk_mwh)
FROM live WHERE date_trunc('hour', ts) >= (SELECT w FROM wm) GROUP BY 1, 2
