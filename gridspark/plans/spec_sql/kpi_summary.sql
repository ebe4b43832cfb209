WITH latest AS (
  SELECT price_area, max(day) AS price_day, arg_max(avg_price, day) AS price_now FROM prices_daily GROUP BY 1
), co2_latest AS (
  SELECT price_area, max(day) AS co2_day FROM co2_daily
  WHERE day < (SELECT max(day) FROM co2_daily) GROUP BY 1
), negs AS (
  SELECT price_area,
         count(*) FILTER (WHERE hour >= {AS_OF} - INTERVAL 30 DAY) AS neg_last30,
         count(*) FILTER (WHERE hour >= {AS_OF} - INTERVAL 60 DAY AND hour < {AS_OF} - INTERVAL 30 DAY) AS neg_prev30
  FROM prices_hourly WHERE avg_spot_mwh < 0 GROUP BY 1
)
SELECT l.price_area, l.price_day, p.avg_price AS price_now, pp.avg_price AS price_prev,
       c.co2_day, cn.avg_co2 AS co2_now, cp.avg_co2 AS co2_prev,
       coalesce(n.neg_last30, 0) AS neg_last30, coalesce(n.neg_prev30, 0) AS neg_prev30
FROM latest l
JOIN prices_daily p ON p.price_area = l.price_area AND p.day = l.price_day
LEFT JOIN prices_daily pp ON pp.price_area = l.price_area AND pp.day = l.price_day - INTERVAL 1 DAY
LEFT JOIN co2_latest c ON c.price_area = l.price_area
LEFT JOIN co2_daily cn ON cn.price_area = l.price_area AND cn.day = c.co2_day
LEFT JOIN co2_daily cp ON cp.price_area = l.price_area AND cp.day = c.co2_day - INTERVAL 1 DAY
LEFT JOIN negs n ON n.price_area = l.price_area
