-- Requests and errors per 5-minute window, endpoint and status.
SELECT make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS window_start, endpoint, status,
       count(*) AS requests, count(error_type) AS errors
FROM (SELECT DISTINCT * FROM request_log) GROUP BY ALL
