-- Prediction error rate per 5-minute window from per-second error and prediction rates.
WITH w AS (SELECT make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS window_start, count(error_type) AS errors,
                  CAST(sum(CASE WHEN endpoint = '/predict' AND status = 200 THEN 1 ELSE 0 END) AS BIGINT) AS predictions
           FROM (SELECT DISTINCT * FROM request_log) GROUP BY ALL)
SELECT window_start, errors, predictions,
       (errors / 300.0e0) / ((errors / 300.0e0) + (predictions / 300.0e0) + 0.0001e0) AS error_rate
FROM w
