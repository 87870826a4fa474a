-- False and true positive rates at every distinct threshold, plus the (0, 0) start with a null threshold.
WITH c AS (SELECT model_name, model_version, split, propensity_score AS score, count(*) AS n, sum(target) AS p
           FROM (%(scored_rows)s) GROUP BY ALL),
cum AS (SELECT *, sum(p) OVER w AS cp, sum(n - p) OVER w AS cq, sum(p) OVER g AS tp, sum(n - p) OVER g AS tq
        FROM c WINDOW w AS (PARTITION BY model_name, model_version, split ORDER BY score DESC),
                      g AS (PARTITION BY model_name, model_version, split))
SELECT model_name, model_version, split, score AS threshold, cq / tq AS fpr, cp / tp AS tpr
FROM cum WHERE tp > 0 AND tq > 0
UNION ALL
SELECT DISTINCT model_name, model_version, split, NULL::DOUBLE, 0.0e0, 0.0e0 FROM cum WHERE tp > 0 AND tq > 0
