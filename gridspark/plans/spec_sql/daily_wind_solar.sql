SELECT CAST(ts AS DATE) AS day, avg(wind_onshore_mw) AS onshore_mw, avg(wind_offshore_mw) AS offshore_mw,
       avg(solar_mw) AS solar_mw
FROM production_forecasts GROUP BY 1
