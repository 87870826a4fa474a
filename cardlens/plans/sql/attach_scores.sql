-- The raw customer table with version 4 of the champion's score and scoring time.
SELECT m.*, s.propensity_score, s.scored_at
FROM customer_master m
LEFT JOIN (SELECT DISTINCT customer_id, propensity_score, scored_at FROM model_scores
           WHERE model_name = 'card_uptake_gbt' AND model_version = '4') s USING (customer_id)
