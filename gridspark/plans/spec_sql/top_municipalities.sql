WITH b AS (
  SELECT municipality_code, sum(consumption_kwh) / 1e6 AS gwh
  FROM consumption_daily_municipality
  WHERE CAST(day AS TIMESTAMP) >= {AS_OF} - INTERVAL 12 MONTH
  GROUP BY 1
), r AS (
  SELECT b.municipality_code, coalesce(m.municipality, CAST(b.municipality_code AS VARCHAR)) AS municipality, b.gwh,
         row_number() OVER (ORDER BY b.gwh DESC, b.municipality_code ASC) AS rank
  FROM b LEFT JOIN municipalities m ON m.municipality_code = b.municipality_code
  WHERE b.gwh IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, municipality_code, municipality, gwh FROM r WHERE rank <= 15
