-- Lift by decile position (1 = highest bucket) and cumulative gain against population share.
SELECT model_name, model_version, split,
       row_number() OVER (PARTITION BY model_name, model_version, split ORDER BY decile DESC) AS position,
       lift, cum_total_pct AS population_share, cum_positives_pct AS gain
FROM (%(decile_table)s)
