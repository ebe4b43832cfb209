WITH w AS (
  SELECT CAST(ts AS DATE) AS day, price_area, avg(wind_onshore_mw + wind_offshore_mw) AS wind_mw
  FROM production_forecasts GROUP BY 1, 2
)
SELECT w.day, w.price_area, w.wind_mw, p.avg_price FROM w JOIN prices_daily p USING (day, price_area)
