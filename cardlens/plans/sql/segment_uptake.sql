-- Card uptake and version 4 champion scores by customer segment.
WITH l AS (SELECT DISTINCT customer_id, target FROM customer_features),
s AS (SELECT DISTINCT customer_id, propensity_score FROM model_scores
      WHERE model_name = 'card_uptake_gbt' AND model_version = '4')
SELECT m.segment, count(*) AS customers, count(l.target) AS labelled, avg(l.target) AS uptake_rate,
       avg(s.propensity_score) AS mean_score, count(s.propensity_score) AS scored
FROM customer_master m LEFT JOIN l USING (customer_id) LEFT JOIN s USING (customer_id) GROUP BY m.segment
