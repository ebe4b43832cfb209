WITH days AS (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS local_day FROM (
    SELECT CAST(timezone('Europe/Copenhagen', timezone('UTC', hour)) AS DATE) AS d FROM prices_hourly)
), gas_daily AS (
  SELECT d.local_day, g.date AS gas_date, g.close_eur_mwh AS gas_eur_mwh FROM days d
  LEFT JOIN LATERAL (SELECT date, close_eur_mwh FROM gas_prices WHERE date <= d.local_day - INTERVAL 2 DAY
                     ORDER BY date DESC LIMIT 1) g ON true
)
SELECT local_day, gas_date, gas_eur_mwh FROM gas_daily
