SELECT municipality_code, CAST(date_trunc('month', day) AS DATE) AS month, sum(consumption_kwh) / 1e6 AS gwh
FROM consumption_daily_municipality
WHERE day < CAST(date_trunc('month', {AS_OF}) AS DATE)
GROUP BY 1, 2
