-- Last scraped value of each gauge series, ties by the larger value.
WITH s AS (SELECT DISTINCT instance, metric,
                  array_to_string(list_sort(list_transform(map_entries(labels), lambda e: e.key || '=' || e.value)), ',')
                    AS labels_text, scraped_at, value
           FROM metric_samples
           WHERE metric IN ('drift_detected', 'drift_score', 'drifted_features_count', 'model_load_time_seconds'))
SELECT instance, metric, coalesce(labels_text, '') AS labels_text, max(scraped_at) AS scraped_at,
       arg_max(value, (scraped_at, value)) AS value
FROM s GROUP BY instance, metric, labels_text
