-- The floor(n * 0.1) highest scores per model version, ties by ascending customer_id.
WITH s AS (SELECT DISTINCT model_name, model_version, customer_id, propensity_score FROM model_scores
           WHERE propensity_score IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model_name, model_version ORDER BY propensity_score DESC, customer_id) AS rank,
             count(*) OVER (PARTITION BY model_name, model_version) AS n FROM s)
SELECT model_name, model_version, customer_id, propensity_score, CAST(rank AS BIGINT) AS rank
FROM r WHERE rank <= floor(n * 0.10e0)
