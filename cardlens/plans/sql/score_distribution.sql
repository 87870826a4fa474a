-- Per-hour cumulative counts of served scores at 0.0 to 1.0 in steps of 0.1 and +Inf, and rates per second.
WITH p AS (SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS window_start, propensity_score
           FROM (SELECT DISTINCT * FROM request_log)
           WHERE endpoint = '/predict' AND status = 200 AND propensity_score IS NOT NULL),
b AS (SELECT * FROM (VALUES ('0.0', 0.0e0), ('0.1', 0.1e0), ('0.2', 0.2e0), ('0.3', 0.3e0), ('0.4', 0.4e0),
                            ('0.5', 0.5e0), ('0.6', 0.6e0), ('0.7', 0.7e0), ('0.8', 0.8e0), ('0.9', 0.9e0),
                            ('1.0', 1.0e0), ('+Inf', 'inf'::DOUBLE)) t(le, bound))
SELECT window_start, le, CAST(sum(CASE WHEN propensity_score <= bound THEN 1 ELSE 0 END) AS BIGINT) AS bucket_count,
       sum(CASE WHEN propensity_score <= bound THEN 1 ELSE 0 END) / 3600.0e0 AS rate
FROM p, b GROUP BY window_start, le
