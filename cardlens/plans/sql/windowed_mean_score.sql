-- Mean served score per hour and model version.
SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS window_start, model_version,
       count(*) AS predictions, sum(propensity_score) / count(*) AS mean_score
FROM (SELECT DISTINCT * FROM request_log)
WHERE endpoint = '/predict' AND status = 200 AND propensity_score IS NOT NULL GROUP BY ALL
