WITH t AS (SELECT price_area, quantile_cont(actual, 0.99) AS threshold FROM scored_hours GROUP BY 1)
SELECT s.price_area, CASE WHEN s.actual >= t.threshold THEN 'spike' ELSE 'normal' END AS segment,
       count(*) AS n, avg(s.abs_err) AS model_mae, avg(abs(s.actual - p.avg_price)) AS naive_mae
FROM scored_hours s JOIN t USING (price_area)
LEFT JOIN prices_hourly p ON p.price_area = s.price_area AND p.hour = s.ts - INTERVAL 24 HOUR
GROUP BY 1, 2
