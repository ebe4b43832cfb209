WITH w AS (
  SELECT CAST(ts AS DATE) AS day, price_area, avg(wind_onshore_mw + wind_offshore_mw) AS wind_mw
  FROM production_forecasts GROUP BY 1, 2
), j AS (
  SELECT w.price_area, w.wind_mw, p.avg_price FROM w JOIN prices_daily p USING (day, price_area)
  WHERE w.wind_mw IS NOT NULL AND p.avg_price IS NOT NULL
)
SELECT price_area, count(*) AS n,
       CASE WHEN regr_sxx(avg_price, wind_mw) > 0 AND regr_syy(avg_price, wind_mw) > 0
            THEN regr_sxy(avg_price, wind_mw) / sqrt(regr_sxx(avg_price, wind_mw) * regr_syy(avg_price, wind_mw)) END AS r
FROM j GROUP BY 1
