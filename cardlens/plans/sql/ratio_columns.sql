-- Stored rows (copies kept) with NaN read as null and the 13 ratio, velocity, gap and interaction features:
-- a zero denominator gives 0, a null operand gives null.
WITH c AS (SELECT customer_id, split, target,
                  age,
                  gender,
                  CASE WHEN isnan(tenure_to_bank) THEN NULL ELSE tenure_to_bank END AS tenure_to_bank,
                  CASE WHEN isnan(avg_casa_this_m) THEN NULL ELSE avg_casa_this_m END AS avg_casa_this_m,
                  CASE WHEN isnan(avg_bal_amt_6mtd_fcy_casa) THEN NULL ELSE avg_bal_amt_6mtd_fcy_casa END AS avg_bal_amt_6mtd_fcy_casa,
                  CASE WHEN isnan(avg_bal_amt_ytd_fcy_casa) THEN NULL ELSE avg_bal_amt_ytd_fcy_casa END AS avg_bal_amt_ytd_fcy_casa,
                  CASE WHEN isnan(cr_amt_mtd_fcy_casa) THEN NULL ELSE cr_amt_mtd_fcy_casa END AS cr_amt_mtd_fcy_casa,
                  CASE WHEN isnan(dr_amt_mtd_fcy_casa) THEN NULL ELSE dr_amt_mtd_fcy_casa END AS dr_amt_mtd_fcy_casa,
                  CASE WHEN isnan(cr_amt_qtd_fcy_casa) THEN NULL ELSE cr_amt_qtd_fcy_casa END AS cr_amt_qtd_fcy_casa,
                  CASE WHEN isnan(dr_amt_qtd_fcy_casa) THEN NULL ELSE dr_amt_qtd_fcy_casa END AS dr_amt_qtd_fcy_casa,
                  CASE WHEN isnan(avg_loan_lmt) THEN NULL ELSE avg_loan_lmt END AS avg_loan_lmt,
                  CASE WHEN isnan(max_loan_lmt) THEN NULL ELSE max_loan_lmt END AS max_loan_lmt,
                  CASE WHEN isnan(max_loan_dsbr_amt) THEN NULL ELSE max_loan_dsbr_amt END AS max_loan_dsbr_amt,
                  CASE WHEN isnan(avg_loan_duration) THEN NULL ELSE avg_loan_duration END AS avg_loan_duration,
                  CASE WHEN isnan(avg_td_last_2m) THEN NULL ELSE avg_td_last_2m END AS avg_td_last_2m,
                  CASE WHEN isnan(sum_td_this_m) THEN NULL ELSE sum_td_this_m END AS sum_td_this_m
           FROM customer_features),
v AS (SELECT *,
             CASE WHEN dr_amt_qtd_fcy_casa = 0 THEN 0.0e0 ELSE dr_amt_mtd_fcy_casa / dr_amt_qtd_fcy_casa END AS spend_velocity,
             CASE WHEN cr_amt_qtd_fcy_casa = 0 THEN 0.0e0 ELSE cr_amt_mtd_fcy_casa / cr_amt_qtd_fcy_casa END AS txn_velocity,
             CASE WHEN avg_bal_amt_ytd_fcy_casa = 0 THEN 0.0e0
                  ELSE dr_amt_mtd_fcy_casa / avg_bal_amt_ytd_fcy_casa END AS utilization_ratio
      FROM c)
SELECT *,
       CASE WHEN cr_amt_mtd_fcy_casa = 0 THEN 0.0e0 ELSE dr_amt_mtd_fcy_casa / cr_amt_mtd_fcy_casa END AS debit_credit_ratio,
       CASE WHEN dr_amt_mtd_fcy_casa = 0 THEN 0.0e0 ELSE avg_bal_amt_ytd_fcy_casa / dr_amt_mtd_fcy_casa END AS cash_pressure,
       dr_amt_qtd_fcy_casa - cr_amt_qtd_fcy_casa AS pressure_score,
       (spend_velocity + txn_velocity) / 2 AS momentum_score,
       CASE WHEN avg_bal_amt_6mtd_fcy_casa = 0 THEN 0.0e0 ELSE avg_casa_this_m / avg_bal_amt_6mtd_fcy_casa END AS casa_trend,
       CASE WHEN avg_bal_amt_6mtd_fcy_casa = 0 THEN 0.0e0
            ELSE avg_bal_amt_ytd_fcy_casa / avg_bal_amt_6mtd_fcy_casa END AS balance_change_ratio,
       max_loan_lmt - avg_loan_lmt AS loan_gap,
       CASE WHEN avg_loan_lmt = 0 THEN 0.0e0 ELSE max_loan_dsbr_amt / avg_loan_lmt END AS loan_pressure_ratio,
       tenure_to_bank * utilization_ratio AS tenure_x_util,
       age * spend_velocity AS age_x_spend
FROM v
