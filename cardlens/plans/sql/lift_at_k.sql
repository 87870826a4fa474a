-- Target rate of the top floor(n * 0.1) rows (score descending, customer_id ascending) over the overall rate.
WITH scored AS (%(scored_rows)s),
r AS (SELECT *, row_number() OVER (PARTITION BY model_name, model_version, split
                                   ORDER BY propensity_score DESC, customer_id) AS rk,
             count(*) OVER (PARTITION BY model_name, model_version, split) AS n,
             sum(target) OVER (PARTITION BY model_name, model_version, split) AS tp
      FROM scored),
m AS (SELECT *, CAST(floor(n * 0.1e0) AS BIGINT) AS top_m FROM r)
SELECT model_name, model_version, split, CAST(max(n) AS BIGINT) AS rows, max(top_m) AS top_rows,
       CAST(coalesce(sum(CASE WHEN rk <= top_m THEN target END), 0) AS BIGINT) AS top_positives,
       CASE WHEN max(top_m) > 0 AND max(tp) > 0 THEN
         (coalesce(sum(CASE WHEN rk <= top_m THEN target END), 0) / max(top_m)) / (max(tp) / max(n)) END AS lift
FROM m GROUP BY ALL
