-- Binary features and the label hold only 0 and 1; nulls violate except for gender.
WITH e AS (SELECT r.*, f.eligible_by_age, f.high_spend_flag, f.low_balance_flag, f.active_txn_flag
           FROM (%(ratio_columns)s) r
           JOIN (SELECT DISTINCT customer_id, eligible_by_age, high_spend_flag, low_balance_flag, active_txn_flag
                 FROM (%(flag_features)s)) f USING (customer_id)),
b AS (SELECT 'gender' AS col, count(DISTINCT gender) AS d, sum(CASE WHEN gender IS NOT NULL AND gender NOT IN (0, 1) THEN 1 ELSE 0 END) AS bad FROM e
  UNION ALL SELECT 'eligible_by_age' AS col, count(DISTINCT eligible_by_age) AS d, sum(CASE WHEN eligible_by_age IS NOT NULL AND eligible_by_age NOT IN (0, 1) THEN 1 WHEN eligible_by_age IS NULL THEN 1 ELSE 0 END) AS bad FROM e
  UNION ALL SELECT 'high_spend_flag' AS col, count(DISTINCT high_spend_flag) AS d, sum(CASE WHEN high_spend_flag IS NOT NULL AND high_spend_flag NOT IN (0, 1) THEN 1 WHEN high_spend_flag IS NULL THEN 1 ELSE 0 END) AS bad FROM e
  UNION ALL SELECT 'low_balance_flag' AS col, count(DISTINCT low_balance_flag) AS d, sum(CASE WHEN low_balance_flag IS NOT NULL AND low_balance_flag NOT IN (0, 1) THEN 1 WHEN low_balance_flag IS NULL THEN 1 ELSE 0 END) AS bad FROM e
  UNION ALL SELECT 'active_txn_flag' AS col, count(DISTINCT active_txn_flag) AS d, sum(CASE WHEN active_txn_flag IS NOT NULL AND active_txn_flag NOT IN (0, 1) THEN 1 WHEN active_txn_flag IS NULL THEN 1 ELSE 0 END) AS bad FROM e
  UNION ALL SELECT 'target' AS col, count(DISTINCT target) AS d, sum(CASE WHEN target IS NOT NULL AND target NOT IN (0, 1) THEN 1 WHEN target IS NULL THEN 1 ELSE 0 END) AS bad FROM e)
SELECT 'binary_domain' AS "check", col AS "column", CAST(d AS DOUBLE) AS observed, CAST(bad AS BIGINT) AS violations,
       bad = 0 AS passed
FROM b
