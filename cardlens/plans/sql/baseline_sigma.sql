-- Population standard deviation of each compared feature's finite baseline values.
WITH b AS (SELECT CAST(age AS DOUBLE) AS age, CAST(gender AS DOUBLE) AS gender, CAST(tenure_to_bank AS DOUBLE) AS tenure_to_bank, CAST(avg_casa_this_m AS DOUBLE) AS avg_casa_this_m, CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE) AS avg_bal_amt_6mtd_fcy_casa, CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE) AS avg_bal_amt_ytd_fcy_casa, CAST(cr_amt_mtd_fcy_casa AS DOUBLE) AS cr_amt_mtd_fcy_casa, CAST(dr_amt_mtd_fcy_casa AS DOUBLE) AS dr_amt_mtd_fcy_casa, CAST(cr_amt_qtd_fcy_casa AS DOUBLE) AS cr_amt_qtd_fcy_casa, CAST(dr_amt_qtd_fcy_casa AS DOUBLE) AS dr_amt_qtd_fcy_casa, CAST(avg_loan_lmt AS DOUBLE) AS avg_loan_lmt, CAST(max_loan_lmt AS DOUBLE) AS max_loan_lmt, CAST(max_loan_dsbr_amt AS DOUBLE) AS max_loan_dsbr_amt, CAST(avg_loan_duration AS DOUBLE) AS avg_loan_duration, CAST(avg_td_last_2m AS DOUBLE) AS avg_td_last_2m, CAST(sum_td_this_m AS DOUBLE) AS sum_td_this_m FROM (SELECT DISTINCT * FROM customer_features WHERE split = 'valid')),
bl AS (UNPIVOT b ON age, gender, tenure_to_bank, avg_casa_this_m, avg_bal_amt_6mtd_fcy_casa, avg_bal_amt_ytd_fcy_casa, cr_amt_mtd_fcy_casa, dr_amt_mtd_fcy_casa, cr_amt_qtd_fcy_casa, dr_amt_qtd_fcy_casa, avg_loan_lmt, max_loan_lmt, max_loan_dsbr_amt, avg_loan_duration, avg_td_last_2m, sum_td_this_m INTO NAME feature VALUE value)
SELECT feature, stddev_pop(value) AS sigma FROM bl WHERE isfinite(value) GROUP BY feature
