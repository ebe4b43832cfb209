WITH h AS (
  SELECT price_area, CAST(date_trunc('month', hour) AS DATE) AS month,
         CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', hour))) AS INTEGER) AS hod, avg(avg_price) AS p
  FROM prices_hourly GROUP BY 1, 2, 3
)
SELECT price_area, month,
       max(p) FILTER (WHERE hod = 0) AS "0", max(p) FILTER (WHERE hod = 1) AS "1", max(p) FILTER (WHERE hod = 2) AS "2",
       max(p) FILTER (WHERE hod = 3) AS "3", max(p) FILTER (WHERE hod = 4) AS "4", max(p) FILTER (WHERE hod = 5) AS "5",
       max(p) FILTER (WHERE hod = 6) AS "6", max(p) FILTER (WHERE hod = 7) AS "7", max(p) FILTER (WHERE hod = 8) AS "8",
       max(p) FILTER (WHERE hod = 9) AS "9", max(p) FILTER (WHERE hod = 10) AS "10", max(p) FILTER (WHERE hod = 11) AS "11",
       max(p) FILTER (WHERE hod = 12) AS "12", max(p) FILTER (WHERE hod = 13) AS "13", max(p) FILTER (WHERE hod = 14) AS "14",
       max(p) FILTER (WHERE hod = 15) AS "15", max(p) FILTER (WHERE hod = 16) AS "16", max(p) FILTER (WHERE hod = 17) AS "17",
       max(p) FILTER (WHERE hod = 18) AS "18", max(p) FILTER (WHERE hod = 19) AS "19", max(p) FILTER (WHERE hod = 20) AS "20",
       max(p) FILTER (WHERE hod = 21) AS "21", max(p) FILTER (WHERE hod = 22) AS "22", max(p) FILTER (WHERE hod = 23) AS "23"
FROM h GROUP BY 1, 2
