-- Histograms of baseline and current finite values on 10 shared equal-width bins per compared feature.
WITH b AS (SELECT CAST(age AS DOUBLE) AS age, CAST(gender AS DOUBLE) AS gender, CAST(tenure_to_bank AS DOUBLE) AS tenure_to_bank, CAST(avg_casa_this_m AS DOUBLE) AS avg_casa_this_m, CAST(avg_bal_amt_6mtd_fcy_casa AS DOUBLE) AS avg_bal_amt_6mtd_fcy_casa, CAST(avg_bal_amt_ytd_fcy_casa AS DOUBLE) AS avg_bal_amt_ytd_fcy_casa, CAST(cr_amt_mtd_fcy_casa AS DOUBLE) AS cr_amt_mtd_fcy_casa, CAST(dr_amt_mtd_fcy_casa AS DOUBLE) AS dr_amt_mtd_fcy_casa, CAST(cr_amt_qtd_fcy_casa AS DOUBLE) AS cr_amt_qtd_fcy_casa, CAST(dr_amt_qtd_fcy_casa AS DOUBLE) AS dr_amt_qtd_fcy_casa, CAST(avg_loan_lmt AS DOUBLE) AS avg_loan_lmt, CAST(max_loan_lmt AS DOUBLE) AS max_loan_lmt, CAST(max_loan_dsbr_amt AS DOUBLE) AS max_loan_dsbr_amt, CAST(avg_loan_duration AS DOUBLE) AS avg_loan_duration, CAST(avg_td_last_2m AS DOUBLE) AS avg_td_last_2m, CAST(sum_td_this_m AS DOUBLE) AS sum_td_this_m FROM (SELECT DISTINCT * FROM customer_features WHERE split = 'valid')),
c AS (SELECT element_at(features, 'age')[1] AS age, element_at(features, 'gender')[1] AS gender, element_at(features, 'tenure_to_bank')[1] AS tenure_to_bank, element_at(features, 'avg_casa_this_m')[1] AS avg_casa_this_m, element_at(features, 'avg_bal_amt_6mtd_fcy_casa')[1] AS avg_bal_amt_6mtd_fcy_casa, element_at(features, 'avg_bal_amt_ytd_fcy_casa')[1] AS avg_bal_amt_ytd_fcy_casa, element_at(features, 'cr_amt_mtd_fcy_casa')[1] AS cr_amt_mtd_fcy_casa, element_at(features, 'dr_amt_mtd_fcy_casa')[1] AS dr_amt_mtd_fcy_casa, element_at(features, 'cr_amt_qtd_fcy_casa')[1] AS cr_amt_qtd_fcy_casa, element_at(features, 'dr_amt_qtd_fcy_casa')[1] AS dr_amt_qtd_fcy_casa, element_at(features, 'avg_loan_lmt')[1] AS avg_loan_lmt, element_at(features, 'max_loan_lmt')[1] AS max_loan_lmt, element_at(features, 'max_loan_dsbr_amt')[1] AS max_loan_dsbr_amt, element_at(features, 'avg_loan_duration')[1] AS avg_loan_duration, element_at(features, 'avg_td_last_2m')[1] AS avg_td_last_2m, element_at(features, 'sum_td_this_m')[1] AS sum_td_this_m FROM (%(recent_window)s)),
bl AS (SELECT feature, value, 'b' AS side FROM (UNPIVOT b ON age, gender, tenure_to_bank, avg_casa_this_m, avg_bal_amt_6mtd_fcy_casa, avg_bal_amt_ytd_fcy_casa, cr_amt_mtd_fcy_casa, dr_amt_mtd_fcy_casa, cr_amt_qtd_fcy_casa, dr_amt_qtd_fcy_casa, avg_loan_lmt, max_loan_lmt, max_loan_dsbr_amt, avg_loan_duration, avg_td_last_2m, sum_td_this_m INTO NAME feature VALUE value) WHERE isfinite(value)),
cl AS (SELECT feature, value, 'c' AS side FROM (UNPIVOT c ON age, gender, tenure_to_bank, avg_casa_this_m, avg_bal_amt_6mtd_fcy_casa, avg_bal_amt_ytd_fcy_casa, cr_amt_mtd_fcy_casa, dr_amt_mtd_fcy_casa, cr_amt_qtd_fcy_casa, dr_amt_qtd_fcy_casa, avg_loan_lmt, max_loan_lmt, max_loan_dsbr_amt, avg_loan_duration, avg_td_last_2m, sum_td_this_m INTO NAME feature VALUE value) WHERE isfinite(value)),
a AS (SELECT * FROM bl UNION ALL SELECT * FROM cl),
r AS (SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5e0 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5e0 ELSE max(value) END AS hi,
             count(*) FILTER (WHERE side = 'b') AS nb, count(*) FILTER (WHERE side = 'c') AS nc
      FROM a GROUP BY feature),
x AS (SELECT a.feature, least(CAST(floor((a.value - r.lo) / ((r.hi - r.lo) / 10.0e0)) AS BIGINT), 9) AS bin, a.side
      FROM a JOIN r USING (feature)),
cnt AS (SELECT feature, bin, count(*) FILTER (WHERE side = 'b') AS bc, count(*) FILTER (WHERE side = 'c') AS cc
        FROM x GROUP BY feature, bin),
g AS (SELECT r.*, CAST(i AS BIGINT) AS bin FROM r, range(0, 10) t(i))
SELECT g.feature, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 10.0e0) AS lower, g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10.0e0) AS upper,
       CAST(coalesce(cnt.bc, 0) AS BIGINT) AS baseline_count, CAST(coalesce(cnt.cc, 0) AS BIGINT) AS current_count,
       CASE WHEN g.nb > 0 THEN coalesce(cnt.bc, 0) / g.nb END AS baseline_share,
       CASE WHEN g.nc > 0 THEN coalesce(cnt.cc, 0) / g.nc END AS current_share
FROM g LEFT JOIN cnt USING (feature, bin)
