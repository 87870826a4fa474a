-- AUC, KS and lift at the top tenth per model version and split, rounded half to even to six places.
WITH a AS (%(roc_auc)s), k AS (%(ks_statistic)s), l AS (%(lift_at_k)s)
SELECT a.model_name, a.model_version, a.split, a.rows, a.positives, round_even(a.auc, 6) AS auc,
       round_even(k.ks, 6) AS ks, round_even(l.lift, 6) AS lift_at_10
FROM a JOIN k USING (model_name, model_version, split) JOIN l USING (model_name, model_version, split)
