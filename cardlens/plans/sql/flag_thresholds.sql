-- Spend and balance thresholds: median debit and 25th percentile CASA of distinct training rows.
SELECT quantile_cont(CASE WHEN NOT isnan(dr_amt_mtd_fcy_casa) THEN dr_amt_mtd_fcy_casa END, 0.5e0) AS spend_threshold,
       quantile_cont(CASE WHEN NOT isnan(avg_casa_this_m) THEN avg_casa_this_m END, 0.25e0) AS balance_threshold
FROM (SELECT DISTINCT * FROM customer_features) WHERE split = 'train'
