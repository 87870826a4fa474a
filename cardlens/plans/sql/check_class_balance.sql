-- Positive rate of the label over stored rows (copies kept); outside 1%% to 99%% or undefined is a violation.
SELECT 'class_balance' AS "check", 'target' AS "column", avg(target) AS observed,
       CAST(CASE WHEN avg(target) IS NULL OR avg(target) < 0.01e0 OR avg(target) > 0.99e0 THEN 1 ELSE 0 END AS BIGINT)
         AS violations,
       NOT (avg(target) IS NULL OR avg(target) < 0.01e0 OR avg(target) > 0.99e0) AS passed
FROM customer_features
