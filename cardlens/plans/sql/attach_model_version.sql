-- The version promoted last at or before each successful prediction, beside the version that was logged.
WITH promoted AS (
    SELECT changed_at, arg_max(version, event_id) AS serving_version FROM model_stage_events
    WHERE model_name = 'card_uptake_gbt' AND stage = 'Production' GROUP BY changed_at),
served AS (
    SELECT DISTINCT request_id, ts, model_version AS logged_version FROM request_log
    WHERE endpoint = '/predict' AND status = 200)
SELECT request_id, ts, logged_version, serving_version, serving_version = logged_version AS matches
FROM served ASOF LEFT JOIN promoted ON served.ts >= promoted.changed_at
