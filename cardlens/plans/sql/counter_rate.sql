-- Daily increase and per-second rate of cumulative counters, a drop counting as a restart.
WITH s AS (SELECT DISTINCT instance, metric,
                  coalesce(array_to_string(list_sort(list_transform(map_entries(labels),
                                                                    lambda e: e.key || '=' || e.value)), ','), '')
                    AS labels_text, scraped_at, value
           FROM metric_samples
           WHERE metric LIKE '%%\_total' ESCAPE '\' OR metric LIKE '%%\_bucket' ESCAPE '\'
              OR metric LIKE '%%\_count' ESCAPE '\' OR metric LIKE '%%\_sum' ESCAPE '\'),
d AS (SELECT *, make_timestamp(epoch_us(scraped_at) // 86400000000 * 86400000000) AS window_start FROM s),
l AS (SELECT *, lag(value) OVER (PARTITION BY instance, metric, labels_text, window_start ORDER BY scraped_at) AS prev
      FROM d)
SELECT instance, metric, labels_text, window_start, count(*) AS samples,
       sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END) AS increase,
       sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END)
         / ((epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 1e6) AS rate
FROM l GROUP BY ALL HAVING count(*) >= 2
