WITH b AS (
  SELECT municipality_code, sum(consumption_kwh) / 1e6 AS gwh
  FROM consumption_daily_municipality
  WHERE CAST(day AS TIMESTAMP) >= {AS_OF} - INTERVAL 12 MONTH
  GROUP BY 1
)
SELECT b.municipality_code, coalesce(m.municipality, CAST(b.municipality_code AS VARCHAR)) AS municipality, b.gwh,
       CASE WHEN m.population <> 0 THEN b.gwh * 1e6 / m.population END AS kwh_per_resident
FROM b LEFT JOIN municipalities m ON m.municipality_code = b.municipality_code
