-- Selection and capture rates of the top prospects by gender label and age decade.
WITH top AS (%(top_prospects)s),
s AS (SELECT DISTINCT model_name, model_version, customer_id FROM model_scores WHERE propensity_score IS NOT NULL),
t AS (SELECT customer_id, max(target) AS target FROM customer_features GROUP BY customer_id),
g AS (%(gender_labels)s),
r AS (SELECT s.*, top.customer_id IS NOT NULL AS chosen, coalesce(target = 1, false) AS holder, gender_label AS gender,
             CASE WHEN age BETWEEN 18 AND 100 THEN CAST(age // 10 * 10 AS VARCHAR) END AS age
      FROM s LEFT JOIN top USING (model_name, model_version, customer_id) LEFT JOIN t USING (customer_id)
      LEFT JOIN g USING (customer_id) LEFT JOIN customer_master USING (customer_id)),
l AS (SELECT model_name, model_version, chosen, holder, 'gender' AS attribute, gender AS value FROM r
      UNION ALL SELECT model_name, model_version, chosen, holder, 'age', age FROM r),
c AS (SELECT model_name, model_version, attribute, value, count(*) AS customers, count(*) FILTER (WHERE chosen) AS selected,
             count(*) FILTER (WHERE holder) AS positives, count(*) FILTER (WHERE holder AND chosen) AS captured FROM l GROUP BY ALL),
u AS (SELECT *, row_number() OVER (PARTITION BY model_name, model_version, attribute ORDER BY value IS NULL, customers DESC, value) AS place FROM c)
SELECT c.*, c.selected / c.customers AS selection_rate, CASE WHEN c.positives > 0 THEN c.captured / c.positives END AS capture_rate,
       CASE WHEN u.selected > 0 AND u.value IS NOT NULL THEN (c.selected / c.customers) / (u.selected / u.customers) END AS impact_ratio
FROM c JOIN u ON u.place = 1 AND (u.model_name, u.model_version, u.attribute) = (c.model_name, c.model_version, c.attribute)
