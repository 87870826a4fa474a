-- Per score bucket, highest first: counts, response rate, lift and cumulative shares.
WITH b AS (%(quantile_buckets)s),
j AS (SELECT b.*, s.target FROM b JOIN (%(scored_rows)s) s USING (model_name, model_version, split, customer_id)),
per AS (SELECT model_name, model_version, split, bucket AS decile, count(*) AS total, sum(target) AS positives,
               count(*) - sum(target) AS negatives
        FROM j WHERE bucket IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(total) OVER g AS gt, sum(positives) OVER g AS gp, sum(negatives) OVER g AS gn,
             sum(total) OVER w AS cum_total, sum(positives) OVER w AS cum_positives, sum(negatives) OVER w AS cum_negatives
      FROM per WINDOW g AS (PARTITION BY model_name, model_version, split),
                      w AS (PARTITION BY model_name, model_version, split ORDER BY decile DESC))
SELECT model_name, model_version, split, decile, CAST(total AS BIGINT) AS total, CAST(positives AS BIGINT) AS positives,
       CAST(negatives AS BIGINT) AS negatives, positives / total AS response_rate,
       CASE WHEN gp > 0 THEN (positives / total) / (gp / gt) END AS lift,
       CAST(cum_total AS BIGINT) AS cum_total, CAST(cum_positives AS BIGINT) AS cum_positives,
       CAST(cum_negatives AS BIGINT) AS cum_negatives,
       CASE WHEN gt > 0 THEN cum_total / gt END AS cum_total_pct,
       CASE WHEN gp > 0 THEN cum_positives / gp END AS cum_positives_pct,
       CASE WHEN gn > 0 THEN cum_negatives / gn END AS cum_negatives_pct
FROM c
