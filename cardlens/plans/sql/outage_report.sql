-- Unbroken runs of three or more failed predictions, numbered by the answered requests before them.
WITH p AS (SELECT DISTINCT request_id, ts, status, error_type, model_version, trim(customer_id) AS c FROM request_log WHERE endpoint = '/predict'),
n AS (SELECT *, count(*) FILTER (WHERE status < 500) OVER (ORDER BY ts, request_id) AS run FROM p),
o AS (SELECT run, arg_min(request_id, (ts, request_id)) AS first_request_id, min(ts) AS started_at, max(ts) AS last_failure_at, count(*) AS requests,
             count(DISTINCT nullif(c, '')) AS customers, coalesce(list_sort(list(DISTINCT error_type) FILTER (WHERE error_type IS NOT NULL)), []) AS error_types
      FROM n WHERE status >= 500 GROUP BY run HAVING count(*) >= 3)
SELECT o.* EXCLUDE (run), (SELECT min(ts) FROM n WHERE n.run = o.run + 1 AND status < 500) AS recovered_at,
       (SELECT arg_max(coalesce(model_version, ''), (n.run)) FROM n WHERE status = 200 AND n.run <= o.run) AS version_before,
       (SELECT arg_min(coalesce(model_version, ''), (n.run)) FROM n WHERE status = 200 AND n.run > o.run) AS version_after
FROM o
