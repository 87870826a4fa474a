-- Finite values per compared feature: baseline (distinct valid rows) and the 500 newest captures, counted per value.
WITH b AS (SELECT CAST(age AS DOUBLE) AS age, CAST(gender AS DOUBLE) AS gender, CAST(tenure_to_bank AS DOUBLE) AS tenure_to_bank, CAST(avg_casa_this_m AS DOUBLE) AS avg_casa_this_m, CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE) AS avg_bal_amt_6mtd_fcy_casa, CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE) AS avg_bal_amt_ytd_fcy_casa, CAST(cr_amt_mtd_fcy_casa AS DOUBLE) AS cr_amt_mtd_fcy_casa, CAST(dr_amt_mtd_fcy_casa AS DOUBLE) AS dr_amt_mtd_fcy_casa, CAST(cr_amt_qtd_fcy_casa AS DOUBLE) AS cr_amt_qtd_fcy_casa, CAST(dr_amt_qtd_fcy_casa AS DOUBLE) AS dr_amt_qtd_fcy_casa, CAST(avg_loan_lmt AS DOUBLE) AS avg_loan_lmt, CAST(max_loan_lmt AS DOUBLE) AS max_loan_lmt, CAST(max_loan_dsbr_amt AS DOUBLE) AS max_loan_dsbr_amt, CAST(avg_loan_duration AS DOUBLE) AS avg_loan_duration, CAST(avg_td_last_2m AS DOUBLE) AS avg_td_last_2m, CAST(sum_td_this_m AS DOUBLE) AS sum_td_this_m FROM (SELECT DISTINCT * FROM customer_features WHERE split = 'valid')),
c AS (SELECT element_at(features, 'age')[1] AS age, element_at(features, 'gender')[1] AS gender, element_at(features, 'tenure_to_bank')[1] AS tenure_to_bank, element_at(features, 'avg_casa_this_m')[1] AS avg_casa_this_m, element_at(features, 'avg_bal_amt_6mtd_fcy_casa')[1] AS avg_bal_amt_6mtd_fcy_casa, element_at(features, 'avg_bal_amt_ytd_fcy_casa')[1] AS avg_bal_amt_ytd_fcy_casa, element_at(features, 'cr_amt_mtd_fcy_casa')[1] AS cr_amt_mtd_fcy_casa, element_at(features, 'dr_amt_mtd_fcy_casa')[1] AS dr_amt_mtd_fcy_casa, element_at(features, 'cr_amt_qtd_fcy_casa')[1] AS cr_amt_qtd_fcy_casa, element_at(features, 'dr_amt_qtd_fcy_casa')[1] AS dr_amt_qtd_fcy_casa, element_at(features, 'avg_loan_lmt')[1] AS avg_loan_lmt, element_at(features, 'max_loan_lmt')[1] AS max_loan_lmt, element_at(features, 'max_loan_dsbr_amt')[1] AS max_loan_dsbr_amt, element_at(features, 'avg_loan_duration')[1] AS avg_loan_duration, element_at(features, 'avg_td_last_2m')[1] AS avg_td_last_2m, element_at(features, 'sum_td_this_m')[1] AS sum_td_this_m FROM (%(recent_window)s)),
bl AS (UNPIVOT b ON age, gender, tenure_to_bank, avg_casa_this_m, avg_bal_amt_6mtd_fcy_casa, avg_bal_amt_ytd_fcy_casa, cr_amt_mtd_fcy_casa, dr_amt_mtd_fcy_casa, cr_amt_qtd_fcy_casa, dr_amt_qtd_fcy_casa, avg_loan_lmt, max_loan_lmt, max_loan_dsbr_amt, avg_loan_duration, avg_td_last_2m, sum_td_this_m INTO NAME feature VALUE value),
cl AS (UNPIVOT c ON age, gender, tenure_to_bank, avg_casa_this_m, avg_bal_amt_6mtd_fcy_casa, avg_bal_amt_ytd_fcy_casa, cr_amt_mtd_fcy_casa, dr_amt_mtd_fcy_casa, cr_amt_qtd_fcy_casa, dr_amt_qtd_fcy_casa, avg_loan_lmt, max_loan_lmt, max_loan_dsbr_amt, avg_loan_duration, avg_td_last_2m, sum_td_this_m INTO NAME feature VALUE value),
v AS (SELECT feature, value, 1 AS nb, 0 AS nc FROM bl WHERE isfinite(value)
      UNION ALL SELECT feature, value, 0, 1 FROM cl WHERE isfinite(value))
SELECT feature, value, sum(nb) AS nb, sum(nc) AS nc FROM v GROUP BY feature, value
