-- Score bucket: number of distinct interior decile edges strictly below the score.
WITH scored AS (%(scored_rows)s),
e AS (SELECT model_name, model_version, split,
             list_sort(list_distinct(quantile_cont(propensity_score, [0.0e0,0.1e0,0.2e0,0.3e0,0.4e0,0.5e0,0.6e0,0.7e0,0.8e0,0.9e0,1.0e0]))) AS d
      FROM scored GROUP BY ALL)
SELECT s.model_name, s.model_version, s.split, s.customer_id, s.propensity_score,
       CASE WHEN len(e.d) > 1 THEN CAST(len(list_filter(e.d[2:len(e.d) - 1], lambda x: x < s.propensity_score)) AS BIGINT) END AS bucket
FROM scored s JOIN e USING (model_name, model_version, split)
