SELECT price_area, count(*) AS n,
       quantile_cont(abs_err, 0.5) AS p50, quantile_cont(abs_err, 0.75) AS p75,
       quantile_cont(abs_err, 0.9) AS p90, quantile_cont(abs_err, 0.99) AS p99, max(abs_err) AS max_err
FROM scored_hours GROUP BY 1
