-- Current stage of each model version: its latest event, ties by higher event_id.
SELECT model_name, version, arg_max(stage, (changed_at, event_id)) AS current_stage,
       max(changed_at) AS since, arg_max(stage, (changed_at, event_id)) = 'Production' AS serving
FROM model_stage_events GROUP BY ALL
