-- Share of null or NaN values per compared feature in the validation baseline and the 500 newest captures.
WITH b AS (SELECT avg(CASE WHEN age IS NULL OR isnan(CAST(age AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS age,
       avg(CASE WHEN gender IS NULL OR isnan(CAST(gender AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS gender,
       avg(CASE WHEN tenure_to_bank IS NULL OR isnan(CAST(tenure_to_bank AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS tenure_to_bank,
       avg(CASE WHEN avg_casa_this_m IS NULL OR isnan(CAST(avg_casa_this_m AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS avg_casa_this_m,
       avg(CASE WHEN avg_bal_amt_6mtd_fcy_casa IS NULL OR isnan(CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS avg_bal_amt_6mtd_fcy_casa,
       avg(CASE WHEN avg_bal_amt_ytd_fcy_casa IS NULL OR isnan(CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS avg_bal_amt_ytd_fcy_casa,
       avg(CASE WHEN cr_amt_mtd_fcy_casa IS NULL OR isnan(CAST(cr_amt_mtd_fcy_casa AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS cr_amt_mtd_fcy_casa,
       avg(CASE WHEN dr_amt_mtd_fcy_casa IS NULL OR isnan(CAST(dr_amt_mtd_fcy_casa AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS dr_amt_mtd_fcy_casa,
       avg(CASE WHEN cr_amt_qtd_fcy_casa IS NULL OR isnan(CAST(cr_amt_qtd_fcy_casa AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS cr_amt_qtd_fcy_casa,
       avg(CASE WHEN dr_amt_qtd_fcy_casa IS NULL OR isnan(CAST(dr_amt_qtd_fcy_casa AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS dr_amt_qtd_fcy_casa,
       avg(CASE WHEN avg_loan_lmt IS NULL OR isnan(CAST(avg_loan_lmt AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS avg_loan_lmt,
       avg(CASE WHEN max_loan_lmt IS NULL OR isnan(CAST(max_loan_lmt AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS max_loan_lmt,
       avg(CASE WHEN max_loan_dsbr_amt IS NULL OR isnan(CAST(max_loan_dsbr_amt AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS max_loan_dsbr_amt,
       avg(CASE WHEN avg_loan_duration IS NULL OR isnan(CAST(avg_loan_duration AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS avg_loan_duration,
       avg(CASE WHEN avg_td_last_2m IS NULL OR isnan(CAST(avg_td_last_2m AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS avg_td_last_2m,
       avg(CASE WHEN sum_td_this_m IS NULL OR isnan(CAST(sum_td_this_m AS DOUBLE)) THEN 1.0e0 ELSE 0.0e0 END) AS sum_td_this_m
           FROM (SELECT DISTINCT * FROM customer_features WHERE split = 'valid')),
c AS (SELECT avg(CASE WHEN element_at(features, 'age')[1] IS NULL OR isnan(element_at(features, 'age')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS age,
       avg(CASE WHEN element_at(features, 'gender')[1] IS NULL OR isnan(element_at(features, 'gender')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS gender,
       avg(CASE WHEN element_at(features, 'tenure_to_bank')[1] IS NULL OR isnan(element_at(features, 'tenure_to_bank')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS tenure_to_bank,
       avg(CASE WHEN element_at(features, 'avg_casa_this_m')[1] IS NULL OR isnan(element_at(features, 'avg_casa_this_m')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS avg_casa_this_m,
       avg(CASE WHEN element_at(features, 'avg_bal_amt_6mtd_fcy_casa')[1] IS NULL OR isnan(element_at(features, 'avg_bal_amt_6mtd_fcy_casa')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS avg_bal_amt_6mtd_fcy_casa,
       avg(CASE WHEN element_at(features, 'avg_bal_amt_ytd_fcy_casa')[1] IS NULL OR isnan(element_at(features, 'avg_bal_amt_ytd_fcy_casa')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS avg_bal_amt_ytd_fcy_casa,
       avg(CASE WHEN element_at(features, 'cr_amt_mtd_fcy_casa')[1] IS NULL OR isnan(element_at(features, 'cr_amt_mtd_fcy_casa')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS cr_amt_mtd_fcy_casa,
       avg(CASE WHEN element_at(features, 'dr_amt_mtd_fcy_casa')[1] IS NULL OR isnan(element_at(features, 'dr_amt_mtd_fcy_casa')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS dr_amt_mtd_fcy_casa,
       avg(CASE WHEN element_at(features, 'cr_amt_qtd_fcy_casa')[1] IS NULL OR isnan(element_at(features, 'cr_amt_qtd_fcy_casa')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS cr_amt_qtd_fcy_casa,
       avg(CASE WHEN element_at(features, 'dr_amt_qtd_fcy_casa')[1] IS NULL OR isnan(element_at(features, 'dr_amt_qtd_fcy_casa')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS dr_amt_qtd_fcy_casa,
       avg(CASE WHEN element_at(features, 'avg_loan_lmt')[1] IS NULL OR isnan(element_at(features, 'avg_loan_lmt')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS avg_loan_lmt,
       avg(CASE WHEN element_at(features, 'max_loan_lmt')[1] IS NULL OR isnan(element_at(features, 'max_loan_lmt')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS max_loan_lmt,
       avg(CASE WHEN element_at(features, 'max_loan_dsbr_amt')[1] IS NULL OR isnan(element_at(features, 'max_loan_dsbr_amt')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS max_loan_dsbr_amt,
       avg(CASE WHEN element_at(features, 'avg_loan_duration')[1] IS NULL OR isnan(element_at(features, 'avg_loan_duration')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS avg_loan_duration,
       avg(CASE WHEN element_at(features, 'avg_td_last_2m')[1] IS NULL OR isnan(element_at(features, 'avg_td_last_2m')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS avg_td_last_2m,
       avg(CASE WHEN element_at(features, 'sum_td_this_m')[1] IS NULL OR isnan(element_at(features, 'sum_td_this_m')[1]) THEN 1.0e0 ELSE 0.0e0 END) AS sum_td_this_m
      FROM (%(recent_window)s))
SELECT * FROM (SELECT 'age', b.age, c.age FROM b, c
UNION ALL SELECT 'gender', b.gender, c.gender FROM b, c
UNION ALL SELECT 'tenure_to_bank', b.tenure_to_bank, c.tenure_to_bank FROM b, c
UNION ALL SELECT 'avg_casa_this_m', b.avg_casa_this_m, c.avg_casa_this_m FROM b, c
UNION ALL SELECT 'avg_bal_amt_6mtd_fcy_casa', b.avg_bal_amt_6mtd_fcy_casa, c.avg_bal_amt_6mtd_fcy_casa FROM b, c
UNION ALL SELECT 'avg_bal_amt_ytd_fcy_casa', b.avg_bal_amt_ytd_fcy_casa, c.avg_bal_amt_ytd_fcy_casa FROM b, c
UNION ALL SELECT 'cr_amt_mtd_fcy_casa', b.cr_amt_mtd_fcy_casa, c.cr_amt_mtd_fcy_casa FROM b, c
UNION ALL SELECT 'dr_amt_mtd_fcy_casa', b.dr_amt_mtd_fcy_casa, c.dr_amt_mtd_fcy_casa FROM b, c
UNION ALL SELECT 'cr_amt_qtd_fcy_casa', b.cr_amt_qtd_fcy_casa, c.cr_amt_qtd_fcy_casa FROM b, c
UNION ALL SELECT 'dr_amt_qtd_fcy_casa', b.dr_amt_qtd_fcy_casa, c.dr_amt_qtd_fcy_casa FROM b, c
UNION ALL SELECT 'avg_loan_lmt', b.avg_loan_lmt, c.avg_loan_lmt FROM b, c
UNION ALL SELECT 'max_loan_lmt', b.max_loan_lmt, c.max_loan_lmt FROM b, c
UNION ALL SELECT 'max_loan_dsbr_amt', b.max_loan_dsbr_amt, c.max_loan_dsbr_amt FROM b, c
UNION ALL SELECT 'avg_loan_duration', b.avg_loan_duration, c.avg_loan_duration FROM b, c
UNION ALL SELECT 'avg_td_last_2m', b.avg_td_last_2m, c.avg_td_last_2m FROM b, c
UNION ALL SELECT 'sum_td_this_m', b.sum_td_this_m, c.sum_td_this_m FROM b, c) t(feature, baseline_missing, current_missing)
