-- Cumulative latency bucket counts with sum and count per hour, method and endpoint.
WITH r AS (SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS window_start, method, endpoint,
                  latency_seconds FROM (SELECT DISTINCT * FROM request_log)),
b AS (SELECT * FROM (VALUES ('0.01', 0.01e0), ('0.05', 0.05e0), ('0.1', 0.1e0), ('0.5', 0.5e0), ('1.0', 1.0e0),
                            ('2.0', 2.0e0), ('5.0', 5.0e0), ('10.0', 10.0e0), ('+Inf', 'inf'::DOUBLE)) t(le, bound))
SELECT window_start, method, endpoint, le,
       CAST(sum(CASE WHEN latency_seconds <= bound THEN 1 ELSE 0 END) AS BIGINT) AS bucket_count,
       sum(latency_seconds) AS latency_sum, count(latency_seconds) AS latency_count
FROM r, b GROUP BY window_start, method, endpoint, le
