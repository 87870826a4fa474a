-- Predictions per second over 5-minute windows starting every minute, per model name and version.
WITH p AS (SELECT DISTINCT * FROM request_log WHERE endpoint = '/predict' AND status = 200),
w AS (SELECT p.*, make_timestamp((epoch_us(ts) // 60000000 - o) * 60000000) AS window_start
      FROM p, range(0, 5) t(o))
SELECT window_start, model_name, model_version, count(*) AS predictions, count(*) / 300.0e0 AS rate
FROM w GROUP BY ALL
