WITH w AS (
  SELECT CAST(ts AS DATE) AS day, price_area, avg(wind_onshore_mw + wind_offshore_mw) AS wind_mw
  FROM production_forecasts GROUP BY 1, 2
), j AS (
  SELECT w.price_area, w.wind_mw, p.avg_price FROM w JOIN prices_daily p USING (day, price_area)
  WHERE w.wind_mw IS NOT NULL AND p.avg_price IS NOT NULL
), f AS (
  SELECT price_area,
         CASE WHEN regr_sxx(avg_price, wind_mw) > 0 THEN regr_sxy(avg_price, wind_mw) / regr_sxx(avg_price, wind_mw) END AS slope,
         avg(avg_price) AS my, avg(wind_mw) AS mx, min(wind_mw) AS wind_min, max(wind_mw) AS wind_max
  FROM j GROUP BY 1
)
SELECT price_area, slope, my - slope * mx AS intercept, wind_min, wind_max,
       slope * wind_min + (my - slope * mx) AS price_at_min, slope * wind_max + (my - slope * mx) AS price_at_max
FROM f
