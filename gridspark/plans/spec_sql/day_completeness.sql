WITH d AS (
  SELECT price_area, CAST(timezone('Europe/Copenhagen', timezone('UTC', ts)) AS DATE) AS local_day,
         list(DISTINCT date_trunc('hour', ts)) FILTER (WHERE predicted_price IS NOT NULL) AS have
  FROM latest_predictions GROUP BY 1, 2
), e AS (
  SELECT *, timezone('UTC', timezone('Europe/Copenhagen', CAST(local_day AS TIMESTAMP))) AS s,
         timezone('UTC', timezone('Europe/Copenhagen', CAST(local_day + INTERVAL 1 DAY AS TIMESTAMP))) AS e_
  FROM d
), m AS (
  SELECT *, list_filter(generate_series(s, e_ - INTERVAL 1 HOUR, INTERVAL 1 HOUR), lambda x: NOT list_contains(coalesce(have, []), x)) AS missing
  FROM e
)
SELECT price_area, local_day, CAST(date_diff('hour', s, e_) AS INTEGER) AS expected_hours,
       CAST(coalesce(len(have), 0) AS INTEGER) AS hours, missing AS missing_hours, len(missing) = 0 AS complete
FROM m
