-- Non-binary features with at most one distinct value, and interaction terms with no non-zero value.
WITH e AS (SELECT r.*, f.eligible_by_age, f.high_spend_flag, f.low_balance_flag, f.active_txn_flag
           FROM (%(ratio_columns)s) r
           JOIN (SELECT DISTINCT customer_id, eligible_by_age, high_spend_flag, low_balance_flag, active_txn_flag
                 FROM (%(flag_features)s)) f USING (customer_id)),
g AS (SELECT 'constant' AS chk, 'age' AS col, count(DISTINCT age) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'tenure_to_bank' AS col, count(DISTINCT tenure_to_bank) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'avg_casa_this_m' AS col, count(DISTINCT avg_casa_this_m) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'avg_bal_amt_6mtd_fcy_casa' AS col, count(DISTINCT avg_bal_amt_6mtd_fcy_casa) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'avg_bal_amt_ytd_fcy_casa' AS col, count(DISTINCT avg_bal_amt_ytd_fcy_casa) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'cr_amt_mtd_fcy_casa' AS col, count(DISTINCT cr_amt_mtd_fcy_casa) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'dr_amt_mtd_fcy_casa' AS col, count(DISTINCT dr_amt_mtd_fcy_casa) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'cr_amt_qtd_fcy_casa' AS col, count(DISTINCT cr_amt_qtd_fcy_casa) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'dr_amt_qtd_fcy_casa' AS col, count(DISTINCT dr_amt_qtd_fcy_casa) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'avg_loan_lmt' AS col, count(DISTINCT avg_loan_lmt) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'max_loan_lmt' AS col, count(DISTINCT max_loan_lmt) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'max_loan_dsbr_amt' AS col, count(DISTINCT max_loan_dsbr_amt) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'avg_loan_duration' AS col, count(DISTINCT avg_loan_duration) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'avg_td_last_2m' AS col, count(DISTINCT avg_td_last_2m) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'sum_td_this_m' AS col, count(DISTINCT sum_td_this_m) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'debit_credit_ratio' AS col, count(DISTINCT debit_credit_ratio) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'cash_pressure' AS col, count(DISTINCT cash_pressure) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'pressure_score' AS col, count(DISTINCT pressure_score) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'spend_velocity' AS col, count(DISTINCT spend_velocity) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'txn_velocity' AS col, count(DISTINCT txn_velocity) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'momentum_score' AS col, count(DISTINCT momentum_score) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'casa_trend' AS col, count(DISTINCT casa_trend) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'balance_change_ratio' AS col, count(DISTINCT balance_change_ratio) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'utilization_ratio' AS col, count(DISTINCT utilization_ratio) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'loan_gap' AS col, count(DISTINCT loan_gap) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'loan_pressure_ratio' AS col, count(DISTINCT loan_pressure_ratio) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'tenure_x_util' AS col, count(DISTINCT tenure_x_util) AS o FROM e
  UNION ALL SELECT 'constant' AS chk, 'age_x_spend' AS col, count(DISTINCT age_x_spend) AS o FROM e
  UNION ALL SELECT 'all_zero', 'tenure_x_util', count(*) FILTER (WHERE tenure_x_util IS NOT NULL AND tenure_x_util <> 0) FROM e
  UNION ALL SELECT 'all_zero', 'age_x_spend', count(*) FILTER (WHERE age_x_spend IS NOT NULL AND age_x_spend <> 0) FROM e)
SELECT chk AS "check", col AS "column", CAST(o AS DOUBLE) AS observed,
       CAST(CASE WHEN (chk = 'constant' AND o <= 1) OR (chk = 'all_zero' AND o = 0) THEN 1 ELSE 0 END AS BIGINT) AS violations,
       NOT ((chk = 'constant' AND o <= 1) OR (chk = 'all_zero' AND o = 0)) AS passed
FROM g
