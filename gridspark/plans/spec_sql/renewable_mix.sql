WITH d AS (
  SELECT CAST(ts AS DATE) AS day, avg(wind_onshore_mw) AS onshore, avg(wind_offshore_mw) AS offshore,
         avg(solar_mw) AS solar
  FROM production_forecasts GROUP BY 1
), m AS (
  SELECT avg(onshore) AS onshore, avg(offshore) AS offshore, avg(solar) AS solar FROM d
  WHERE day >= (SELECT max(day) FROM d) - INTERVAL 12 MONTH
)
SELECT 'onshore' AS source, onshore AS avg_mw,
       CASE WHEN onshore + offshore + solar <> 0 THEN onshore / (onshore + offshore + solar) * 100 END AS share_pct FROM m
UNION ALL SELECT 'offshore', offshore,
       CASE WHEN onshore + offshore + solar <> 0 THEN offshore / (onshore + offshore + solar) * 100 END FROM m
UNION ALL SELECT 'solar', solar,
       CASE WHEN onshore + offshore + solar <> 0 THEN solar / (onshore + offshore + solar) * 100 END FROM m
