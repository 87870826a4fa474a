-- Serving decisions for logged scores: score rounded half to even, decision on the unrounded score.
SELECT request_id, round_even(propensity_score, 6) AS propensity_score, propensity_score >= 0.5e0 AS will_open_card,
       0.5e0 AS threshold, model_name, model_version, customer_id
FROM (SELECT DISTINCT * FROM request_log) WHERE propensity_score IS NOT NULL
