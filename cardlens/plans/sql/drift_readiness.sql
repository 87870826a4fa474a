-- Baseline rows (distinct valid rows), rows of the current window, and whether analysis may run.
WITH b AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM customer_features WHERE split = 'valid')),
c AS (SELECT count(*) AS n FROM (%(recent_window)s))
SELECT b.n AS baseline_rows, c.n AS current_rows, b.n > 0 AND c.n >= 100 AS ready,
       CASE WHEN b.n = 0 THEN 'no_baseline' WHEN c.n < 100 THEN 'too_few_samples' END AS reason
FROM b, c
