-- Two-sample KS statistic and asymptotic p-value per compared feature; drift below 0.05.
WITH f AS (SELECT * FROM (VALUES ('age'), ('gender'), ('tenure_to_bank'), ('avg_casa_this_m'), ('avg_bal_amt_6mtd_fcy_casa'), ('avg_bal_amt_ytd_fcy_casa'), ('cr_amt_mtd_fcy_casa'), ('dr_amt_mtd_fcy_casa'), ('cr_amt_qtd_fcy_casa'), ('dr_amt_qtd_fcy_casa'), ('avg_loan_lmt'), ('max_loan_lmt'), ('max_loan_dsbr_amt'), ('avg_loan_duration'), ('avg_td_last_2m'), ('sum_td_this_m')) t(feature)),
d AS (SELECT feature, max(abs(fb - fc)) AS statistic, max(tb) AS nb, max(tc) AS nc
      FROM (%(drift_cdf)s) WHERE tb > 0 AND tc > 0 GROUP BY feature),
n AS (SELECT feature, sum(nb) AS nb, sum(nc) AS nc FROM (%(drift_values)s) GROUP BY feature),
l AS (SELECT d.feature, d.statistic, d.statistic * sqrt(d.nb * d.nc / (d.nb + d.nc)) AS lam FROM d),
p AS (SELECT l.feature, l.statistic,
             CASE WHEN l.lam < 0.2 THEN 1.0e0
                  ELSE least(greatest(2 * (SELECT sum(CASE WHEN j %% 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * l.lam * l.lam))
                                           FROM range(1, 101) r(j)), 0.0e0), 1.0e0) END AS p_value
      FROM l)
SELECT f.feature, p.statistic, p.p_value, p.p_value < 0.05e0 AS drift,
       CAST(coalesce(n.nb, 0) AS BIGINT) AS n_baseline, CAST(coalesce(n.nc, 0) AS BIGINT) AS n_current
FROM f LEFT JOIN p USING (feature) LEFT JOIN n USING (feature)
