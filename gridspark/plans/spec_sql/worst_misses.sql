WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY price_area ORDER BY abs_err DESC, ts) AS rank FROM scored_hours
)
SELECT r.price_area, CAST(r.rank AS INTEGER) AS rank, r.ts, CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', r.ts))) AS INTEGER) AS hour_cph,
       round(r.predicted_price, 2) AS predicted_price, round(r.actual, 2) AS actual_price, round(r.abs_err, 2) AS abs_err,
       f.wind_onshore_mw + f.wind_offshore_mw AS wind_mw
FROM r LEFT JOIN production_forecasts f ON f.price_area = r.price_area AND f.ts = r.ts
WHERE r.rank <= 10
