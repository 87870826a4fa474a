-- Captures per hour and model version, each capture_id counted at its first delivery.
WITH f AS (SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY received_at) AS r FROM prediction_captures)
SELECT make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000) AS window_start, model_version,
       count(*) AS captures, count(propensity_score) AS scored_captures, avg(propensity_score) AS mean_score
FROM f WHERE r = 1 GROUP BY ALL
