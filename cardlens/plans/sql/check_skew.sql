-- Bias-adjusted skewness of each non-binary engineered feature over finite values; |G1| >= 1000 violates.
WITH e AS (SELECT r.*, f.eligible_by_age, f.high_spend_flag, f.low_balance_flag, f.active_txn_flag
           FROM (%(ratio_columns)s) r
           JOIN (SELECT DISTINCT customer_id, eligible_by_age, high_spend_flag, low_balance_flag, active_txn_flag
                 FROM (%(flag_features)s)) f USING (customer_id)),
s AS (SELECT 'age' AS col, count(CASE WHEN isfinite(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'tenure_to_bank' AS col, count(CASE WHEN isfinite(CAST(tenure_to_bank AS DOUBLE)) THEN CAST(tenure_to_bank AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(tenure_to_bank AS DOUBLE)) THEN CAST(tenure_to_bank AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(tenure_to_bank AS DOUBLE)) THEN CAST(tenure_to_bank AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'avg_casa_this_m' AS col, count(CASE WHEN isfinite(CAST(avg_casa_this_m AS DOUBLE)) THEN CAST(avg_casa_this_m AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(avg_casa_this_m AS DOUBLE)) THEN CAST(avg_casa_this_m AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(avg_casa_this_m AS DOUBLE)) THEN CAST(avg_casa_this_m AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'avg_bal_amt_6mtd_fcy_casa' AS col, count(CASE WHEN isfinite(CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE)) THEN CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE)) THEN CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE)) THEN CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'avg_bal_amt_ytd_fcy_casa' AS col, count(CASE WHEN isfinite(CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE)) THEN CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE)) THEN CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE)) THEN CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'cr_amt_mtd_fcy_casa' AS col, count(CASE WHEN isfinite(CAST(cr_amt_mtd_fcy_casa AS DOUBLE)) THEN CAST(cr_amt_mtd_fcy_casa AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(cr_amt_mtd_fcy_casa AS DOUBLE)) THEN CAST(cr_amt_mtd_fcy_casa AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(cr_amt_mtd_fcy_casa AS DOUBLE)) THEN CAST(cr_amt_mtd_fcy_casa AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'dr_amt_mtd_fcy_casa' AS col, count(CASE WHEN isfinite(CAST(dr_amt_mtd_fcy_casa AS DOUBLE)) THEN CAST(dr_amt_mtd_fcy_casa AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(dr_amt_mtd_fcy_casa AS DOUBLE)) THEN CAST(dr_amt_mtd_fcy_casa AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(dr_amt_mtd_fcy_casa AS DOUBLE)) THEN CAST(dr_amt_mtd_fcy_casa AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'cr_amt_qtd_fcy_casa' AS col, count(CASE WHEN isfinite(CAST(cr_amt_qtd_fcy_casa AS DOUBLE)) THEN CAST(cr_amt_qtd_fcy_casa AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(cr_amt_qtd_fcy_casa AS DOUBLE)) THEN CAST(cr_amt_qtd_fcy_casa AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(cr_amt_qtd_fcy_casa AS DOUBLE)) THEN CAST(cr_amt_qtd_fcy_casa AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'dr_amt_qtd_fcy_casa' AS col, count(CASE WHEN isfinite(CAST(dr_amt_qtd_fcy_casa AS DOUBLE)) THEN CAST(dr_amt_qtd_fcy_casa AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(dr_amt_qtd_fcy_casa AS DOUBLE)) THEN CAST(dr_amt_qtd_fcy_casa AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(dr_amt_qtd_fcy_casa AS DOUBLE)) THEN CAST(dr_amt_qtd_fcy_casa AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'avg_loan_lmt' AS col, count(CASE WHEN isfinite(CAST(avg_loan_lmt AS DOUBLE)) THEN CAST(avg_loan_lmt AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(avg_loan_lmt AS DOUBLE)) THEN CAST(avg_loan_lmt AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(avg_loan_lmt AS DOUBLE)) THEN CAST(avg_loan_lmt AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'max_loan_lmt' AS col, count(CASE WHEN isfinite(CAST(max_loan_lmt AS DOUBLE)) THEN CAST(max_loan_lmt AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(max_loan_lmt AS DOUBLE)) THEN CAST(max_loan_lmt AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(max_loan_lmt AS DOUBLE)) THEN CAST(max_loan_lmt AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'max_loan_dsbr_amt' AS col, count(CASE WHEN isfinite(CAST(max_loan_dsbr_amt AS DOUBLE)) THEN CAST(max_loan_dsbr_amt AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(max_loan_dsbr_amt AS DOUBLE)) THEN CAST(max_loan_dsbr_amt AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(max_loan_dsbr_amt AS DOUBLE)) THEN CAST(max_loan_dsbr_amt AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'avg_loan_duration' AS col, count(CASE WHEN isfinite(CAST(avg_loan_duration AS DOUBLE)) THEN CAST(avg_loan_duration AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(avg_loan_duration AS DOUBLE)) THEN CAST(avg_loan_duration AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(avg_loan_duration AS DOUBLE)) THEN CAST(avg_loan_duration AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'avg_td_last_2m' AS col, count(CASE WHEN isfinite(CAST(avg_td_last_2m AS DOUBLE)) THEN CAST(avg_td_last_2m AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(avg_td_last_2m AS DOUBLE)) THEN CAST(avg_td_last_2m AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(avg_td_last_2m AS DOUBLE)) THEN CAST(avg_td_last_2m AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'sum_td_this_m' AS col, count(CASE WHEN isfinite(CAST(sum_td_this_m AS DOUBLE)) THEN CAST(sum_td_this_m AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(sum_td_this_m AS DOUBLE)) THEN CAST(sum_td_this_m AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(sum_td_this_m AS DOUBLE)) THEN CAST(sum_td_this_m AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'debit_credit_ratio' AS col, count(CASE WHEN isfinite(CAST(debit_credit_ratio AS DOUBLE)) THEN CAST(debit_credit_ratio AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(debit_credit_ratio AS DOUBLE)) THEN CAST(debit_credit_ratio AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(debit_credit_ratio AS DOUBLE)) THEN CAST(debit_credit_ratio AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'cash_pressure' AS col, count(CASE WHEN isfinite(CAST(cash_pressure AS DOUBLE)) THEN CAST(cash_pressure AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(cash_pressure AS DOUBLE)) THEN CAST(cash_pressure AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(cash_pressure AS DOUBLE)) THEN CAST(cash_pressure AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'pressure_score' AS col, count(CASE WHEN isfinite(CAST(pressure_score AS DOUBLE)) THEN CAST(pressure_score AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(pressure_score AS DOUBLE)) THEN CAST(pressure_score AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(pressure_score AS DOUBLE)) THEN CAST(pressure_score AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'spend_velocity' AS col, count(CASE WHEN isfinite(CAST(spend_velocity AS DOUBLE)) THEN CAST(spend_velocity AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(spend_velocity AS DOUBLE)) THEN CAST(spend_velocity AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(spend_velocity AS DOUBLE)) THEN CAST(spend_velocity AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'txn_velocity' AS col, count(CASE WHEN isfinite(CAST(txn_velocity AS DOUBLE)) THEN CAST(txn_velocity AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(txn_velocity AS DOUBLE)) THEN CAST(txn_velocity AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(txn_velocity AS DOUBLE)) THEN CAST(txn_velocity AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'momentum_score' AS col, count(CASE WHEN isfinite(CAST(momentum_score AS DOUBLE)) THEN CAST(momentum_score AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(momentum_score AS DOUBLE)) THEN CAST(momentum_score AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(momentum_score AS DOUBLE)) THEN CAST(momentum_score AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'casa_trend' AS col, count(CASE WHEN isfinite(CAST(casa_trend AS DOUBLE)) THEN CAST(casa_trend AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(casa_trend AS DOUBLE)) THEN CAST(casa_trend AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(casa_trend AS DOUBLE)) THEN CAST(casa_trend AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'balance_change_ratio' AS col, count(CASE WHEN isfinite(CAST(balance_change_ratio AS DOUBLE)) THEN CAST(balance_change_ratio AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(balance_change_ratio AS DOUBLE)) THEN CAST(balance_change_ratio AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(balance_change_ratio AS DOUBLE)) THEN CAST(balance_change_ratio AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'utilization_ratio' AS col, count(CASE WHEN isfinite(CAST(utilization_ratio AS DOUBLE)) THEN CAST(utilization_ratio AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(utilization_ratio AS DOUBLE)) THEN CAST(utilization_ratio AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(utilization_ratio AS DOUBLE)) THEN CAST(utilization_ratio AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'loan_gap' AS col, count(CASE WHEN isfinite(CAST(loan_gap AS DOUBLE)) THEN CAST(loan_gap AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(loan_gap AS DOUBLE)) THEN CAST(loan_gap AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(loan_gap AS DOUBLE)) THEN CAST(loan_gap AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'loan_pressure_ratio' AS col, count(CASE WHEN isfinite(CAST(loan_pressure_ratio AS DOUBLE)) THEN CAST(loan_pressure_ratio AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(loan_pressure_ratio AS DOUBLE)) THEN CAST(loan_pressure_ratio AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(loan_pressure_ratio AS DOUBLE)) THEN CAST(loan_pressure_ratio AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'tenure_x_util' AS col, count(CASE WHEN isfinite(CAST(tenure_x_util AS DOUBLE)) THEN CAST(tenure_x_util AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(tenure_x_util AS DOUBLE)) THEN CAST(tenure_x_util AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(tenure_x_util AS DOUBLE)) THEN CAST(tenure_x_util AS DOUBLE) END) AS v FROM e
  UNION ALL SELECT 'age_x_spend' AS col, count(CASE WHEN isfinite(CAST(age_x_spend AS DOUBLE)) THEN CAST(age_x_spend AS DOUBLE) END) AS n, skewness(CASE WHEN isfinite(CAST(age_x_spend AS DOUBLE)) THEN CAST(age_x_spend AS DOUBLE) END) AS g, var_pop(CASE WHEN isfinite(CAST(age_x_spend AS DOUBLE)) THEN CAST(age_x_spend AS DOUBLE) END) AS v FROM e),
g AS (SELECT col, CASE WHEN n < 3 THEN NULL WHEN v = 0 THEN 0.0e0 ELSE g END AS g1 FROM s)
SELECT 'skew' AS "check", col AS "column", g1 AS observed,
       CAST(CASE WHEN abs(g1) >= 1000 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       NOT coalesce(abs(g1) >= 1000, false) AS passed
FROM g
