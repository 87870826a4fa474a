-- Missing (null or NaN) counts per feature and label of the engineered stored rows, against the 0 and 10%% limits.
WITH e AS (SELECT r.*, f.eligible_by_age, f.high_spend_flag, f.low_balance_flag, f.active_txn_flag
           FROM (%(ratio_columns)s) r
           JOIN (SELECT DISTINCT customer_id, eligible_by_age, high_spend_flag, low_balance_flag, active_txn_flag
                 FROM (%(flag_features)s)) f USING (customer_id)),
m AS (SELECT 'age' AS col, count(*) AS n, count(*) - count(age) AS k FROM e
  UNION ALL SELECT 'gender' AS col, count(*) AS n, count(*) - count(gender) AS k FROM e
  UNION ALL SELECT 'tenure_to_bank' AS col, count(*) AS n, count(*) - count(tenure_to_bank) AS k FROM e
  UNION ALL SELECT 'avg_casa_this_m' AS col, count(*) AS n, count(*) - count(avg_casa_this_m) AS k FROM e
  UNION ALL SELECT 'avg_bal_amt_6mtd_fcy_casa' AS col, count(*) AS n, count(*) - count(avg_bal_amt_6mtd_fcy_casa) AS k FROM e
  UNION ALL SELECT 'avg_bal_amt_ytd_fcy_casa' AS col, count(*) AS n, count(*) - count(avg_bal_amt_ytd_fcy_casa) AS k FROM e
  UNION ALL SELECT 'cr_amt_mtd_fcy_casa' AS col, count(*) AS n, count(*) - count(cr_amt_mtd_fcy_casa) AS k FROM e
  UNION ALL SELECT 'dr_amt_mtd_fcy_casa' AS col, count(*) AS n, count(*) - count(dr_amt_mtd_fcy_casa) AS k FROM e
  UNION ALL SELECT 'cr_amt_qtd_fcy_casa' AS col, count(*) AS n, count(*) - count(cr_amt_qtd_fcy_casa) AS k FROM e
  UNION ALL SELECT 'dr_amt_qtd_fcy_casa' AS col, count(*) AS n, count(*) - count(dr_amt_qtd_fcy_casa) AS k FROM e
  UNION ALL SELECT 'avg_loan_lmt' AS col, count(*) AS n, count(*) - count(avg_loan_lmt) AS k FROM e
  UNION ALL SELECT 'max_loan_lmt' AS col, count(*) AS n, count(*) - count(max_loan_lmt) AS k FROM e
  UNION ALL SELECT 'max_loan_dsbr_amt' AS col, count(*) AS n, count(*) - count(max_loan_dsbr_amt) AS k FROM e
  UNION ALL SELECT 'avg_loan_duration' AS col, count(*) AS n, count(*) - count(avg_loan_duration) AS k FROM e
  UNION ALL SELECT 'avg_td_last_2m' AS col, count(*) AS n, count(*) - count(avg_td_last_2m) AS k FROM e
  UNION ALL SELECT 'sum_td_this_m' AS col, count(*) AS n, count(*) - count(sum_td_this_m) AS k FROM e
  UNION ALL SELECT 'debit_credit_ratio' AS col, count(*) AS n, count(*) - count(debit_credit_ratio) AS k FROM e
  UNION ALL SELECT 'cash_pressure' AS col, count(*) AS n, count(*) - count(cash_pressure) AS k FROM e
  UNION ALL SELECT 'pressure_score' AS col, count(*) AS n, count(*) - count(pressure_score) AS k FROM e
  UNION ALL SELECT 'spend_velocity' AS col, count(*) AS n, count(*) - count(spend_velocity) AS k FROM e
  UNION ALL SELECT 'txn_velocity' AS col, count(*) AS n, count(*) - count(txn_velocity) AS k FROM e
  UNION ALL SELECT 'momentum_score' AS col, count(*) AS n, count(*) - count(momentum_score) AS k FROM e
  UNION ALL SELECT 'casa_trend' AS col, count(*) AS n, count(*) - count(casa_trend) AS k FROM e
  UNION ALL SELECT 'balance_change_ratio' AS col, count(*) AS n, count(*) - count(balance_change_ratio) AS k FROM e
  UNION ALL SELECT 'utilization_ratio' AS col, count(*) AS n, count(*) - count(utilization_ratio) AS k FROM e
  UNION ALL SELECT 'loan_gap' AS col, count(*) AS n, count(*) - count(loan_gap) AS k FROM e
  UNION ALL SELECT 'loan_pressure_ratio' AS col, count(*) AS n, count(*) - count(loan_pressure_ratio) AS k FROM e
  UNION ALL SELECT 'tenure_x_util' AS col, count(*) AS n, count(*) - count(tenure_x_util) AS k FROM e
  UNION ALL SELECT 'age_x_spend' AS col, count(*) AS n, count(*) - count(age_x_spend) AS k FROM e
  UNION ALL SELECT 'eligible_by_age' AS col, count(*) AS n, count(*) - count(eligible_by_age) AS k FROM e
  UNION ALL SELECT 'high_spend_flag' AS col, count(*) AS n, count(*) - count(high_spend_flag) AS k FROM e
  UNION ALL SELECT 'low_balance_flag' AS col, count(*) AS n, count(*) - count(low_balance_flag) AS k FROM e
  UNION ALL SELECT 'active_txn_flag' AS col, count(*) AS n, count(*) - count(active_txn_flag) AS k FROM e
  UNION ALL SELECT 'target' AS col, count(*) AS n, count(*) - count(target) AS k FROM e)
SELECT 'no_missing' AS "check", col AS "column", k / n AS observed, CAST(k AS BIGINT) AS violations, k = 0 AS passed FROM m
UNION ALL
SELECT 'missing_rate', col, k / n, CAST(k AS BIGINT), k / n <= 0.10e0 FROM m
