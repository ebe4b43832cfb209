WITH wide AS (
  SELECT ts, max(CASE WHEN location = 'jutland_west' THEN wind_speed_100m_ms END) AS wind_jutland_ms,
         max(CASE WHEN location = 'north_sea' THEN wind_speed_100m_ms END) AS wind_northsea_ms,
         max(CASE WHEN location = 'zealand' THEN wind_speed_100m_ms END) AS wind_zealand_ms,
         avg(shortwave_radiation_wm2) AS solar_rad_wm2, avg(temperature_2m_c) AS temp_c
  FROM weather_forecasts GROUP BY ts
)
SELECT ts, wind_jutland_ms, wind_northsea_ms, wind_zealand_ms, solar_rad_wm2, temp_c FROM wide
