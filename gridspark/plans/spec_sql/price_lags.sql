SELECT price_area, hour AS ts, avg_price AS price,
       lag(avg_price, 24) OVER w AS lag_24_rows, lag(avg_price, 168) OVER w AS lag_168_rows,
       avg(avg_price) OVER (w ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING) AS avg_prev24_rows,
       coalesce(lag(hour, 168) OVER w = hour - INTERVAL 168 HOUR, false) AS gap_free
FROM prices_hourly WINDOW w AS (PARTITION BY price_area ORDER BY hour)
