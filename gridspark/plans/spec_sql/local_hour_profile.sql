WITH p AS (
  SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) AS local_day, CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', ts))) AS INTEGER) AS hour, avg(price_dkk_kwh) AS price
  FROM spot_prices WHERE price_dkk_kwh IS NOT NULL GROUP BY 1, 2, 3
), f AS (
  SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) AS local_day, CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', ts))) AS INTEGER) AS hour,
         avg(coalesce(wind_onshore_mw, 0) + coalesce(wind_offshore_mw, 0)) AS wind,
         avg(coalesce(solar_mw, 0)) AS solar
  FROM production_forecasts GROUP BY 1, 2, 3
)
SELECT p.price_area, p.local_day, p.hour, p.price, f.wind, f.solar
FROM p LEFT JOIN f USING (price_area, local_day, hour)
