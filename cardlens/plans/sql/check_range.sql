-- Bounds on stored rows (copies kept): minimum of the non-null values and the count of values outside the bounds.
WITH r AS (%(ratio_columns)s),
l AS (SELECT 'age' AS col, age AS v, age < 18 OR age > 100 AS bad FROM r
      UNION ALL SELECT 'avg_loan_lmt', avg_loan_lmt, avg_loan_lmt < 0 FROM r
      UNION ALL SELECT 'debit_credit_ratio', debit_credit_ratio, debit_credit_ratio < 0 FROM r
      UNION ALL SELECT 'utilization_ratio', utilization_ratio, utilization_ratio < 0 FROM r
      UNION ALL SELECT 'loan_gap', loan_gap, loan_gap < 0 FROM r
      UNION ALL SELECT 'tenure_to_bank', tenure_to_bank, tenure_to_bank <= 0 FROM r
      UNION ALL SELECT 'spend_velocity', spend_velocity, spend_velocity < 0 OR spend_velocity > 10 FROM r
      UNION ALL SELECT 'momentum_score', momentum_score, momentum_score < 0 OR momentum_score > 5 FROM r)
SELECT 'range' AS "check", col AS "column", min(v) AS observed,
       CAST(sum(CASE WHEN v IS NOT NULL AND bad THEN 1 ELSE 0 END) AS BIGINT) AS violations,
       sum(CASE WHEN v IS NOT NULL AND bad THEN 1 ELSE 0 END) = 0 AS passed
FROM l GROUP BY col
