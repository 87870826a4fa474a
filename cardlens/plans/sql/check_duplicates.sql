-- Rows repeating an earlier row in all features and the label: rows minus distinct rows.
WITH e AS (SELECT r.*, f.eligible_by_age, f.high_spend_flag, f.low_balance_flag, f.active_txn_flag
           FROM (%(ratio_columns)s) r
           JOIN (SELECT DISTINCT customer_id, eligible_by_age, high_spend_flag, low_balance_flag, active_txn_flag
                 FROM (%(flag_features)s)) f USING (customer_id)),
n AS (SELECT count(*) AS n FROM e),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT age, gender, tenure_to_bank, avg_casa_this_m, avg_bal_amt_6mtd_fcy_casa, avg_bal_amt_ytd_fcy_casa, cr_amt_mtd_fcy_casa, dr_amt_mtd_fcy_casa, cr_amt_qtd_fcy_casa, dr_amt_qtd_fcy_casa, avg_loan_lmt, max_loan_lmt, max_loan_dsbr_amt, avg_loan_duration, avg_td_last_2m, sum_td_this_m, debit_credit_ratio, cash_pressure, pressure_score, spend_velocity, txn_velocity, momentum_score, casa_trend, balance_change_ratio, utilization_ratio, loan_gap, loan_pressure_ratio, tenure_x_util, age_x_spend, eligible_by_age, high_spend_flag, low_balance_flag, active_txn_flag, target FROM e))
SELECT 'duplicates' AS "check", '' AS "column", (n - d) / n AS observed, CAST(n - d AS BIGINT) AS violations,
       n = d AS passed
FROM n, d
