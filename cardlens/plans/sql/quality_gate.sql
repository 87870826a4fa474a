-- Each model version and split against AUC > 0.75, KS > 0.35 and lift > 2.0; a null metric fails.
WITH m AS (%(evaluate_models)s)
SELECT model_name, model_version, split, auc, ks, lift_at_10, coalesce(auc > 0.75e0, false) AS auc_ok,
       coalesce(ks > 0.35e0, false) AS ks_ok, coalesce(lift_at_10 > 2.0e0, false) AS lift_ok,
       coalesce(auc > 0.75e0, false) AND coalesce(ks > 0.35e0, false) AND coalesce(lift_at_10 > 2.0e0, false) AS passed
FROM m
