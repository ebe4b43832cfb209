WITH j AS (
  SELECT w.location, w.wind_speed_100m_ms AS s, p.wind_prev_day1_ms AS p
  FROM weather_forecasts w JOIN weather_previous_run p USING (ts, location)
  WHERE w.wind_speed_100m_ms IS NOT NULL AND p.wind_prev_day1_ms IS NOT NULL
)
SELECT location, count(*) AS n,
       CASE WHEN regr_sxx(s, p) > 0 AND regr_syy(s, p) > 0 THEN regr_sxy(s, p) / sqrt(regr_sxx(s, p) * regr_syy(s, p)) END AS corr,
       avg(abs(s - p)) AS mean_abs, quantile_cont(abs(s - p), 0.9) AS p90_abs
FROM j GROUP BY 1
