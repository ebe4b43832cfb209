WITH merged AS (
  SELECT price_area, ts, model_version, arg_min(predicted_price, (predicted_at, -coalesce(predicted_price, '-infinity'::DOUBLE))) AS predicted_price
  FROM receipts WHERE predicted_price IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM receipts r WHERE r.ts = receipts.ts AND r.price_area = receipts.price_area
    AND r.model_version = receipts.model_version AND r.predicted_at = receipts.predicted_at AND r.predicted_price IS NOT NULL)
  GROUP BY 1, 2, 3
), f AS (
  SELECT m.*, abs(m.predicted_price - h.avg_price) AS error,
         try_strptime(CASE length(model_version) WHEN 7 THEN model_version || '-01' ELSE model_version END, '%Y-%m-%d') AS day
  FROM merged m JOIN prices_hourly h ON h.price_area = m.price_area AND h.hour = m.ts
  WHERE regexp_full_match(model_version, '\d{4}-\d{2}(-\d{2})?')
)
SELECT o.price_area, o.model_version AS old_version, n.model_version AS new_version, count(*) AS hours,
       avg(o.error) AS old_mae, avg(n.error) AS new_mae
FROM f o JOIN f n ON n.price_area = o.price_area AND n.ts = o.ts
 AND (n.day, length(n.model_version), n.model_version) > (o.day, length(o.model_version), o.model_version)
WHERE o.error IS NOT NULL AND n.error IS NOT NULL
GROUP BY 1, 2, 3
