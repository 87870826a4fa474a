-- Pearson correlation of each feature with the label over complete rows; null or not above -1 violates.
WITH e AS (SELECT r.*, f.eligible_by_age, f.high_spend_flag, f.low_balance_flag, f.active_txn_flag
           FROM (%(ratio_columns)s) r
           JOIN (SELECT DISTINCT customer_id, eligible_by_age, high_spend_flag, low_balance_flag, active_txn_flag
                 FROM (%(flag_features)s)) f USING (customer_id)),
s AS (SELECT 'age' AS col, count(*) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(age AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(age AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE age IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'gender' AS col, count(*) FILTER (WHERE gender IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(gender AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE gender IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(gender AS DOUBLE)) FILTER (WHERE gender IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE gender IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'tenure_to_bank' AS col, count(*) FILTER (WHERE tenure_to_bank IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(tenure_to_bank AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE tenure_to_bank IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(tenure_to_bank AS DOUBLE)) FILTER (WHERE tenure_to_bank IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE tenure_to_bank IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'avg_casa_this_m' AS col, count(*) FILTER (WHERE avg_casa_this_m IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(avg_casa_this_m AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE avg_casa_this_m IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(avg_casa_this_m AS DOUBLE)) FILTER (WHERE avg_casa_this_m IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE avg_casa_this_m IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'avg_bal_amt_6mtd_fcy_casa' AS col, count(*) FILTER (WHERE avg_bal_amt_6mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE avg_bal_amt_6mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE)) FILTER (WHERE avg_bal_amt_6mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE avg_bal_amt_6mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'avg_bal_amt_ytd_fcy_casa' AS col, count(*) FILTER (WHERE avg_bal_amt_ytd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE avg_bal_amt_ytd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE)) FILTER (WHERE avg_bal_amt_ytd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE avg_bal_amt_ytd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'cr_amt_mtd_fcy_casa' AS col, count(*) FILTER (WHERE cr_amt_mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(cr_amt_mtd_fcy_casa AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE cr_amt_mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(cr_amt_mtd_fcy_casa AS DOUBLE)) FILTER (WHERE cr_amt_mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE cr_amt_mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'dr_amt_mtd_fcy_casa' AS col, count(*) FILTER (WHERE dr_amt_mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(dr_amt_mtd_fcy_casa AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE dr_amt_mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(dr_amt_mtd_fcy_casa AS DOUBLE)) FILTER (WHERE dr_amt_mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE dr_amt_mtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'cr_amt_qtd_fcy_casa' AS col, count(*) FILTER (WHERE cr_amt_qtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(cr_amt_qtd_fcy_casa AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE cr_amt_qtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(cr_amt_qtd_fcy_casa AS DOUBLE)) FILTER (WHERE cr_amt_qtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE cr_amt_qtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'dr_amt_qtd_fcy_casa' AS col, count(*) FILTER (WHERE dr_amt_qtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(dr_amt_qtd_fcy_casa AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE dr_amt_qtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(dr_amt_qtd_fcy_casa AS DOUBLE)) FILTER (WHERE dr_amt_qtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE dr_amt_qtd_fcy_casa IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'avg_loan_lmt' AS col, count(*) FILTER (WHERE avg_loan_lmt IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(avg_loan_lmt AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE avg_loan_lmt IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(avg_loan_lmt AS DOUBLE)) FILTER (WHERE avg_loan_lmt IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE avg_loan_lmt IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'max_loan_lmt' AS col, count(*) FILTER (WHERE max_loan_lmt IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(max_loan_lmt AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE max_loan_lmt IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(max_loan_lmt AS DOUBLE)) FILTER (WHERE max_loan_lmt IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE max_loan_lmt IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'max_loan_dsbr_amt' AS col, count(*) FILTER (WHERE max_loan_dsbr_amt IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(max_loan_dsbr_amt AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE max_loan_dsbr_amt IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(max_loan_dsbr_amt AS DOUBLE)) FILTER (WHERE max_loan_dsbr_amt IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE max_loan_dsbr_amt IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'avg_loan_duration' AS col, count(*) FILTER (WHERE avg_loan_duration IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(avg_loan_duration AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE avg_loan_duration IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(avg_loan_duration AS DOUBLE)) FILTER (WHERE avg_loan_duration IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE avg_loan_duration IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'avg_td_last_2m' AS col, count(*) FILTER (WHERE avg_td_last_2m IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(avg_td_last_2m AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE avg_td_last_2m IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(avg_td_last_2m AS DOUBLE)) FILTER (WHERE avg_td_last_2m IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE avg_td_last_2m IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'sum_td_this_m' AS col, count(*) FILTER (WHERE sum_td_this_m IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(sum_td_this_m AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE sum_td_this_m IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(sum_td_this_m AS DOUBLE)) FILTER (WHERE sum_td_this_m IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE sum_td_this_m IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'debit_credit_ratio' AS col, count(*) FILTER (WHERE debit_credit_ratio IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(debit_credit_ratio AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE debit_credit_ratio IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(debit_credit_ratio AS DOUBLE)) FILTER (WHERE debit_credit_ratio IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE debit_credit_ratio IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'cash_pressure' AS col, count(*) FILTER (WHERE cash_pressure IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(cash_pressure AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE cash_pressure IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(cash_pressure AS DOUBLE)) FILTER (WHERE cash_pressure IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE cash_pressure IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'pressure_score' AS col, count(*) FILTER (WHERE pressure_score IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(pressure_score AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE pressure_score IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(pressure_score AS DOUBLE)) FILTER (WHERE pressure_score IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE pressure_score IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'spend_velocity' AS col, count(*) FILTER (WHERE spend_velocity IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(spend_velocity AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE spend_velocity IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(spend_velocity AS DOUBLE)) FILTER (WHERE spend_velocity IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE spend_velocity IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'txn_velocity' AS col, count(*) FILTER (WHERE txn_velocity IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(txn_velocity AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE txn_velocity IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(txn_velocity AS DOUBLE)) FILTER (WHERE txn_velocity IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE txn_velocity IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'momentum_score' AS col, count(*) FILTER (WHERE momentum_score IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(momentum_score AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE momentum_score IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(momentum_score AS DOUBLE)) FILTER (WHERE momentum_score IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE momentum_score IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'casa_trend' AS col, count(*) FILTER (WHERE casa_trend IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(casa_trend AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE casa_trend IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(casa_trend AS DOUBLE)) FILTER (WHERE casa_trend IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE casa_trend IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'balance_change_ratio' AS col, count(*) FILTER (WHERE balance_change_ratio IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(balance_change_ratio AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE balance_change_ratio IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(balance_change_ratio AS DOUBLE)) FILTER (WHERE balance_change_ratio IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE balance_change_ratio IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'utilization_ratio' AS col, count(*) FILTER (WHERE utilization_ratio IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(utilization_ratio AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE utilization_ratio IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(utilization_ratio AS DOUBLE)) FILTER (WHERE utilization_ratio IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE utilization_ratio IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'loan_gap' AS col, count(*) FILTER (WHERE loan_gap IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(loan_gap AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE loan_gap IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(loan_gap AS DOUBLE)) FILTER (WHERE loan_gap IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE loan_gap IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'loan_pressure_ratio' AS col, count(*) FILTER (WHERE loan_pressure_ratio IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(loan_pressure_ratio AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE loan_pressure_ratio IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(loan_pressure_ratio AS DOUBLE)) FILTER (WHERE loan_pressure_ratio IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE loan_pressure_ratio IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'tenure_x_util' AS col, count(*) FILTER (WHERE tenure_x_util IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(tenure_x_util AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE tenure_x_util IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(tenure_x_util AS DOUBLE)) FILTER (WHERE tenure_x_util IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE tenure_x_util IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'age_x_spend' AS col, count(*) FILTER (WHERE age_x_spend IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(age_x_spend AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE age_x_spend IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(age_x_spend AS DOUBLE)) FILTER (WHERE age_x_spend IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE age_x_spend IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'eligible_by_age' AS col, count(*) FILTER (WHERE eligible_by_age IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(eligible_by_age AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE eligible_by_age IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(eligible_by_age AS DOUBLE)) FILTER (WHERE eligible_by_age IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE eligible_by_age IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'high_spend_flag' AS col, count(*) FILTER (WHERE high_spend_flag IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(high_spend_flag AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE high_spend_flag IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(high_spend_flag AS DOUBLE)) FILTER (WHERE high_spend_flag IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE high_spend_flag IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'low_balance_flag' AS col, count(*) FILTER (WHERE low_balance_flag IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(low_balance_flag AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE low_balance_flag IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(low_balance_flag AS DOUBLE)) FILTER (WHERE low_balance_flag IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE low_balance_flag IS NOT NULL AND target IS NOT NULL) AS sy FROM e
  UNION ALL SELECT 'active_txn_flag' AS col, count(*) FILTER (WHERE active_txn_flag IS NOT NULL AND target IS NOT NULL) AS n, covar_samp(CAST(active_txn_flag AS DOUBLE), CAST(target AS DOUBLE)) FILTER (WHERE active_txn_flag IS NOT NULL AND target IS NOT NULL) AS cv, stddev_samp(CAST(active_txn_flag AS DOUBLE)) FILTER (WHERE active_txn_flag IS NOT NULL AND target IS NOT NULL) AS sx, stddev_samp(CAST(target AS DOUBLE)) FILTER (WHERE active_txn_flag IS NOT NULL AND target IS NOT NULL) AS sy FROM e),
p AS (SELECT col, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN cv / (sx * sy) END AS corr_value FROM s)
SELECT 'label_correlation' AS "check", col AS "column", corr_value AS observed,
       CAST(CASE WHEN corr_value > -1 THEN 0 ELSE 1 END AS BIGINT) AS violations, coalesce(corr_value > -1, false) AS passed
FROM p
