WITH v AS (
  SELECT DISTINCT price_area, model_version,
         CASE WHEN regexp_full_match(model_version, '\d{4}-\d{2}') THEN try_strptime(model_version || '-01', '%Y-%m-%d')
              WHEN regexp_full_match(model_version, '\d{4}-\d{2}-\d{2}') THEN try_strptime(model_version, '%Y-%m-%d') END::DATE AS version_date
  FROM prediction_receipts
)
SELECT price_area, model_version, version_date FROM (
  SELECT *, row_number() OVER (PARTITION BY price_area ORDER BY version_date DESC, length(model_version) DESC, model_version DESC) AS rn
  FROM v WHERE version_date IS NOT NULL) WHERE rn = 1
