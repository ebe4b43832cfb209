WITH m AS (
  SELECT municipality_code, CAST(date_trunc('month', day) AS DATE) AS month, sum(consumption_kwh) / 1e6 AS gwh
  FROM consumption_daily_municipality
  WHERE day < CAST(date_trunc('month', {AS_OF}) AS DATE)
  GROUP BY 1, 2
)
SELECT m.municipality_code, m.month, m.gwh, p.gwh AS gwh_prev,
       (m.gwh - p.gwh) / nullif(abs(p.gwh), 0) * 100 AS change_pct
FROM m LEFT JOIN m p ON p.municipality_code = m.municipality_code AND p.month = CAST(m.month - INTERVAL 1 YEAR AS DATE)
