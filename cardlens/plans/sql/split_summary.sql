-- Rows, distinct customers, base feature columns and target rate per split.
SELECT split, count(*) AS rows, count(DISTINCT customer_id) AS distinct_customers, CAST(16 AS BIGINT) AS feature_columns,
       CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) / count(*) AS target_rate
FROM customer_features GROUP BY split
