WITH wide AS (
  SELECT ts, max(CASE WHEN location = 'jutland_west' THEN wind_speed_100m_ms END) AS wind_jutland_ms,
         max(CASE WHEN location = 'north_sea' THEN wind_speed_100m_ms END) AS wind_northsea_ms,
         max(CASE WHEN location = 'zealand' THEN wind_speed_100m_ms END) AS wind_zealand_ms,
         avg(shortwave_radiation_wm2) AS solar_rad_wm2, avg(temperature_2m_c) AS temp_c
  FROM weather_forecasts GROUP BY ts
), rng AS (
  SELECT min(hour) AS lo, max(hour) + INTERVAL 25 HOUR AS hi FROM prices_hourly
), cand AS (
  SELECT z.price_area, unnest(generate_series(rng.lo, rng.hi - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ts
  FROM (SELECT DISTINCT price_area FROM prices_hourly) z, rng
), targets AS (
  SELECT c.price_area, c.ts, l24.avg_price AS price_lag_24h, l168.avg_price AS price_lag_168h
  FROM cand c
  JOIN prices_hourly l24 ON l24.price_area = c.price_area AND l24.hour = c.ts - INTERVAL 24 HOUR
  JOIN prices_hourly l168 ON l168.price_area = c.price_area AND l168.hour = c.ts - INTERVAL 168 HOUR
), band AS (
  SELECT t.price_area, t.ts, avg(h.avg_price) AS price_avg_prev24h
  FROM targets t JOIN prices_hourly h ON h.price_area = t.price_area
   AND h.hour >= t.ts - INTERVAL 47 HOUR AND h.hour <= t.ts - INTERVAL 24 HOUR
  GROUP BY 1, 2
), framed AS (
  SELECT t.*, b.price_avg_prev24h, w.wind_jutland_ms, w.wind_northsea_ms, w.wind_zealand_ms, w.solar_rad_wm2, w.temp_c,
         g.close_eur_mwh AS gas_eur_mwh,
         CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', t.ts))) AS INTEGER) AS hour_cph,
         CAST(isodow(timezone('Europe/Copenhagen', timezone('UTC', t.ts))) AS INTEGER) AS weekday,
         CAST(month(timezone('Europe/Copenhagen', timezone('UTC', t.ts))) AS INTEGER) AS month
  FROM targets t
  LEFT JOIN band b ON b.price_area = t.price_area AND b.ts = t.ts
  JOIN wide w ON w.ts = t.ts
  LEFT JOIN LATERAL (
    SELECT close_eur_mwh FROM gas_prices
    WHERE date <= CAST(timezone('Europe/Copenhagen', timezone('UTC', t.ts)) AS DATE) - INTERVAL 2 DAY
    ORDER BY date DESC LIMIT 1) g ON true
)
SELECT price_area, ts, price_lag_24h, price_lag_168h, price_avg_prev24h, wind_jutland_ms, wind_northsea_ms, wind_zealand_ms, solar_rad_wm2, temp_c, gas_eur_mwh, hour_cph, weekday, month FROM framed
