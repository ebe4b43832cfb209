WITH ranges(dataset, first, last) AS (
  VALUES ('spot_hourly', DATE '2021-01-01', DATE '2025-10-01'), ('day_ahead', DATE '2025-10-01', NULL),
         ('production_forecast', DATE '2021-01-01', NULL), ('co2', DATE '2021-01-01', NULL),
         ('consumption', DATE '2021-01-01', NULL)
), clock AS (SELECT {AS_OF} AS t), months AS (
  SELECT r.dataset, CAST(unnest(generate_series(r.first,
           least(coalesce(r.last, CAST(date_trunc('month', c.t) AS DATE)), CAST(date_trunc('month', c.t) AS DATE)),
           INTERVAL 1 MONTH)) AS DATE) AS month, c.t
  FROM ranges r, clock c
), ok AS (
  SELECT DISTINCT dataset, month FROM load_runs
  WHERE status = 'ok' AND timezone('UTC', started_at) <= (SELECT t FROM clock)
)
SELECT m.dataset, m.month,
       CASE WHEN CAST(m.month AS TIMESTAMP) < m.t + INTERVAL 2 DAY
             AND CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) > m.t - INTERVAL 10 DAY THEN 'recent'
            WHEN o.dataset IS NULL THEN 'never_ok' END AS reason
FROM months m LEFT JOIN ok o USING (dataset, month)
WHERE (CAST(m.month AS TIMESTAMP) < m.t + INTERVAL 2 DAY AND CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) > m.t - INTERVAL 10 DAY)
   OR o.dataset IS NULL
