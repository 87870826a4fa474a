-- Rows, scored rows and mean, minimum and maximum score per model version.
SELECT model_name, model_version, count(*) AS rows, count(propensity_score) AS scored,
       avg(propensity_score) AS mean_score, min(propensity_score) AS min_score, max(propensity_score) AS max_score
FROM (SELECT DISTINCT model_name, model_version, customer_id, propensity_score FROM model_scores) GROUP BY ALL
