WITH h AS (
  SELECT price_area, CAST(hour(timezone('Europe/Copenhagen', timezone('UTC', ts))) AS INTEGER) AS hour_cph, count(*) AS n, round(avg(abs_err), 3) AS mae
  FROM scored_hours GROUP BY 1, 2
)
SELECT price_area, hour_cph, n, mae,
       CASE WHEN row_number() OVER (PARTITION BY price_area ORDER BY mae DESC, hour_cph) <= 4
            THEN CAST(row_number() OVER (PARTITION BY price_area ORDER BY mae DESC, hour_cph) AS INTEGER) END AS worst_rank,
       CASE WHEN row_number() OVER (PARTITION BY price_area ORDER BY mae ASC, hour_cph) <= 4
            THEN CAST(row_number() OVER (PARTITION BY price_area ORDER BY mae ASC, hour_cph) AS INTEGER) END AS best_rank
FROM h
