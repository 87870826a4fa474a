-- Consecutive predictions of the same customer, and how often the decision at 0.5 changes between them.
WITH p AS (SELECT DISTINCT request_id, ts, model_version, propensity_score AS s, CAST(trim(customer_id) AS HUGEINT) AS c FROM request_log
           WHERE endpoint = '/predict' AND status = 200 AND model_name = 'card_uptake_gbt' AND propensity_score IS NOT NULL
             AND NOT isnan(propensity_score) AND regexp_full_match(trim(customer_id), '[0-9]+')),
n AS (SELECT *, lead(request_id) OVER w AS next_id, lead(model_version) OVER w AS v2, lead(s) OVER w AS s2 FROM p WINDOW w AS (PARTITION BY c ORDER BY ts, request_id))
SELECT model_version AS from_version, v2 AS to_version, count(*) AS pairs, count(*) FILTER (WHERE s < 0.5 AND s2 >= 0.5) AS to_yes,
       count(*) FILTER (WHERE s >= 0.5 AND s2 < 0.5) AS to_no, count(DISTINCT c) FILTER (WHERE (s >= 0.5) <> (s2 >= 0.5)) AS customers,
       avg(CASE WHEN (s >= 0.5) <> (s2 >= 0.5) THEN 1.0 ELSE 0.0 END) AS change_share, avg(abs(s2 - s)) AS mean_abs_change
FROM n WHERE next_id IS NOT NULL GROUP BY model_version, v2
