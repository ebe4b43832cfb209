SELECT ts, price_area, model_version, predicted_price, predicted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, price_area, model_version
                               ORDER BY predicted_at ASC, predicted_price DESC NULLS LAST) AS rn
  FROM receipts) WHERE rn = 1
