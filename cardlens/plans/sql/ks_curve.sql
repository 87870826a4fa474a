-- Cumulative class shares at each distinct score, descending, for groups with both classes.
WITH c AS (SELECT model_name, model_version, split, propensity_score AS score, count(*) AS n, sum(target) AS p
           FROM (%(scored_rows)s) GROUP BY ALL),
cum AS (SELECT *, sum(n) OVER w AS position, sum(p) OVER w AS cp, sum(n - p) OVER w AS cq,
               sum(p) OVER g AS tp, sum(n - p) OVER g AS tq
        FROM c WINDOW w AS (PARTITION BY model_name, model_version, split ORDER BY score DESC),
                      g AS (PARTITION BY model_name, model_version, split))
SELECT model_name, model_version, split, score, CAST(position AS BIGINT) AS position, cp / tp AS cum_pos_share,
       cq / tq AS cum_neg_share, cp / tp - cq / tq AS gap
FROM cum WHERE tp > 0 AND tq > 0
