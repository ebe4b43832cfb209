WITH profile AS (
  SELECT p.price_area, p.local_day, p.hour, p.price, f.wind, f.solar
  FROM (SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) AS local_day, CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', ts))) AS INTEGER) AS hour, avg(price_dkk_kwh) AS price
        FROM spot_prices WHERE price_dkk_kwh IS NOT NULL GROUP BY 1, 2, 3) p
  LEFT JOIN (SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) AS local_day, CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', ts))) AS INTEGER) AS hour,
                    avg(coalesce(wind_onshore_mw, 0) + coalesce(wind_offshore_mw, 0)) AS wind,
                    avg(coalesce(solar_mw, 0)) AS solar
             FROM production_forecasts GROUP BY 1, 2, 3) f USING (price_area, local_day, hour)
), neg AS (
  SELECT price_area, local_day, hour, hour - row_number() OVER (PARTITION BY price_area, local_day ORDER BY hour) AS grp
  FROM profile WHERE price < 0
), runs AS (
  SELECT price_area, local_day, min(hour) AS a, max(hour) + 1 AS b, count(*) AS n FROM neg GROUP BY price_area, local_day, grp
)
SELECT price_area, local_day,
       string_agg(lpad(CAST(a AS VARCHAR), 2, '0') || ':00–' || lpad(CAST(b AS VARCHAR), 2, '0') || ':00', ', ' ORDER BY a) AS ranges,
       CAST(sum(n) AS INTEGER) AS negative_hours
FROM runs GROUP BY 1, 2
