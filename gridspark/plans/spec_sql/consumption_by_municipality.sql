SELECT municipality_code, sum(consumption_kwh) / 1e6 AS gwh
FROM consumption_daily_municipality
WHERE CAST(day AS TIMESTAMP) >= {AS_OF} - INTERVAL 12 MONTH
GROUP BY 1
