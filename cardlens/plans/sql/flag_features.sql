-- The four 0/1 flags of each distinct customer row, with the training-split thresholds on every row.
WITH t AS (%(flag_thresholds)s),
c AS (SELECT DISTINCT * FROM customer_features),
v AS (SELECT customer_id, split,
             CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
             CASE WHEN isnan(dr_amt_mtd_fcy_casa) THEN NULL ELSE dr_amt_mtd_fcy_casa END AS dm,
             CASE WHEN isnan(cr_amt_mtd_fcy_casa) THEN NULL ELSE cr_amt_mtd_fcy_casa END AS cm,
             CASE WHEN isnan(avg_casa_this_m) THEN NULL ELSE avg_casa_this_m END AS casa
      FROM c)
SELECT customer_id, split,
       CAST(coalesce(age >= 22 AND age <= 60, false) AS BIGINT) AS eligible_by_age,
       CAST(coalesce(dm > t.spend_threshold, false) AS BIGINT) AS high_spend_flag,
       CAST(coalesce(casa < t.balance_threshold, false) AS BIGINT) AS low_balance_flag,
       CAST(coalesce(cm + dm > 0, false) AS BIGINT) AS active_txn_flag,
       t.spend_threshold, t.balance_threshold
FROM v, t
