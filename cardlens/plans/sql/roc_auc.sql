-- Exact AUC per model version and split: share of (positive, negative) pairs ranked right, ties half.
WITH scored AS (%(scored_rows)s),
c AS (SELECT model_name, model_version, split, propensity_score AS s,
             count(*) AS n, sum(target) AS p, count(*) - sum(target) AS q
      FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(p) OVER (PARTITION BY model_name, model_version, split ORDER BY s DESC) AS cp FROM c)
SELECT model_name, model_version, split, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(p) AS BIGINT) AS positives,
       CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(q * (cp - p / 2.0)) / (sum(p) * sum(q)) END AS auc
FROM cum GROUP BY ALL
