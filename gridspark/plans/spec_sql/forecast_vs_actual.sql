SELECT l.price_area, l.ts, l.predicted_price, h.avg_price AS actual_price
FROM latest_predictions l LEFT JOIN prices_hourly h ON h.hour = l.ts AND h.price_area = l.price_area
WHERE l.ts >= {AS_OF} - INTERVAL 14 DAY
