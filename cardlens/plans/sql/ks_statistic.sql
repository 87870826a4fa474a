-- KS separation by descending distinct score, with the largest score attaining it.
WITH scored AS (%(scored_rows)s),
c AS (SELECT model_name, model_version, split, propensity_score AS s, sum(target) AS p, count(*) - sum(target) AS q
      FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(p) OVER w AS cp, sum(q) OVER w AS cq,
               sum(p) OVER g AS tp, sum(q) OVER g AS tq
        FROM c WINDOW w AS (PARTITION BY model_name, model_version, split ORDER BY s DESC),
                      g AS (PARTITION BY model_name, model_version, split)),
gaps AS (SELECT *, abs(cp / tp - cq / tq) AS gap FROM cum WHERE tp > 0 AND tq > 0),
best AS (SELECT model_name, model_version, split, max(gap) AS ks FROM gaps GROUP BY ALL)
SELECT g.model_name, g.model_version, g.split, b.ks,
       (SELECT max(s) FROM gaps x WHERE x.model_name = g.model_name AND x.model_version = g.model_version
          AND x.split = g.split AND x.gap = b.ks) AS ks_score
FROM (SELECT DISTINCT model_name, model_version, split FROM scored) g
LEFT JOIN best b USING (model_name, model_version, split)
