-- Wasserstein-1 distance between the two empirical distributions over the baseline deviation; drift at 0.1 or more.
WITH f AS (SELECT * FROM (VALUES ('age'), ('gender'), ('tenure_to_bank'), ('avg_casa_this_m'), ('avg_bal_amt_6mtd_fcy_casa'), ('avg_bal_amt_ytd_fcy_casa'), ('cr_amt_mtd_fcy_casa'), ('dr_amt_mtd_fcy_casa'), ('cr_amt_qtd_fcy_casa'), ('dr_amt_qtd_fcy_casa'), ('avg_loan_lmt'), ('max_loan_lmt'), ('max_loan_dsbr_amt'), ('avg_loan_duration'), ('avg_td_last_2m'), ('sum_td_this_m')) t(feature)),
c AS (%(drift_cdf)s),
w AS (SELECT feature, sum(abs(fb - fc) * coalesce(next_value - value, 0)) AS w FROM c WHERE tb > 0 AND tc > 0
      GROUP BY feature),
s AS (SELECT feature, sum(nb) AS nb, sum(nc) AS nc FROM (%(drift_values)s) GROUP BY feature)
SELECT f.feature, w.w / greatest(coalesce(b.sigma, 0.0e0), 0.001e0) AS score,
       w.w / greatest(coalesce(b.sigma, 0.0e0), 0.001e0) >= 0.1e0 AS drift,
       CAST(coalesce(s.nb, 0) AS BIGINT) AS n_baseline, CAST(coalesce(s.nc, 0) AS BIGINT) AS n_current
FROM f LEFT JOIN w USING (feature) LEFT JOIN s USING (feature)
LEFT JOIN (%(baseline_sigma)s) b USING (feature)
