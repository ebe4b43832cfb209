WITH j AS (
  SELECT l.price_area, l.predicted_price, h.avg_price
  FROM latest_predictions l JOIN prices_hourly h ON h.hour = l.ts AND h.price_area = l.price_area
  WHERE l.ts >= {AS_OF} - INTERVAL 30 DAY
), z AS (SELECT DISTINCT price_area FROM prediction_receipts)
SELECT z.price_area, round(avg(abs(j.predicted_price - j.avg_price)), 3) AS mae, count(j.price_area) AS hours
FROM z LEFT JOIN j USING (price_area) GROUP BY 1
