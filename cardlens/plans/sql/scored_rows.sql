-- Distinct non-null scores with each customer's split and target.
WITH labels AS (SELECT DISTINCT customer_id, split, target FROM customer_features),
scores AS (SELECT DISTINCT customer_id, model_name, model_version, propensity_score
           FROM model_scores WHERE propensity_score IS NOT NULL)
SELECT s.model_name, s.model_version, l.split, s.customer_id, s.propensity_score, l.target
FROM scores s JOIN labels l USING (customer_id)
