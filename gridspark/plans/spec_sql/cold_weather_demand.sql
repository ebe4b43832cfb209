WITH t AS (
  SELECT CAST(ts AS DATE) AS day, avg(temp_c) AS temp_c
  FROM (SELECT ts, avg(temperature_2m_c) AS temp_c FROM weather_forecasts GROUP BY ts) GROUP BY 1
), fit AS (
  SELECT c.heating_category, count(*) AS days, avg(c.consumption_kwh) AS mean_kwh,
         CASE WHEN min(t.temp_c) < max(t.temp_c) THEN regr_slope(c.consumption_kwh, t.temp_c) END AS kwh_per_degree
  FROM consumption_daily_heating c JOIN t USING (day)
  WHERE t.temp_c IS NOT NULL AND c.consumption_kwh IS NOT NULL GROUP BY 1
)
SELECT *, kwh_per_degree / nullif(mean_kwh, 0) * 100 AS pct_per_degree FROM fit
