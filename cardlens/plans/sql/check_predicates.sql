-- Rows where maximum loan limit is below the average limit, or either is null or NaN.
WITH r AS (SELECT CASE WHEN max_loan_lmt IS NULL OR avg_loan_lmt IS NULL OR isnan(max_loan_lmt) OR isnan(avg_loan_lmt)
                       THEN 1 WHEN max_loan_lmt >= avg_loan_lmt THEN 0 ELSE 1 END AS bad
           FROM customer_features)
SELECT 'predicate' AS "check", 'max_loan_ge_avg' AS "column", sum(bad) / count(*) AS observed,
       CAST(sum(bad) AS BIGINT) AS violations, sum(bad) = 0 AS passed
FROM r
