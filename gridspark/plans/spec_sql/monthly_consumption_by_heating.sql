SELECT CAST(date_trunc('month', day) AS DATE) AS month, heating_category,
       CASE heating_category WHEN 'Elvarme eller varmepumpe' THEN 'Electric heating / heat pump'
                             WHEN 'Andet' THEN 'Other heating' ELSE heating_category END AS label,
       sum(consumption_kwh) / 1e6 AS gwh
FROM consumption_daily_heating
WHERE day >= DATE '2021-01-01' AND day < CAST(date_trunc('month', {AS_OF}) AS DATE)
GROUP BY 1, 2
