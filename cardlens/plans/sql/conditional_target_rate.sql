-- Target rate among stored rows (copies kept) where each flag is 1.
WITH f AS (SELECT c.target, f.eligible_by_age, f.high_spend_flag, f.low_balance_flag, f.active_txn_flag
           FROM customer_features c JOIN (%(flag_features)s) f USING (customer_id)),
l AS (SELECT 'eligible_by_age' AS flag, eligible_by_age AS v, target FROM f
      UNION ALL SELECT 'high_spend_flag', high_spend_flag, target FROM f
      UNION ALL SELECT 'low_balance_flag', low_balance_flag, target FROM f
      UNION ALL SELECT 'active_txn_flag', active_txn_flag, target FROM f)
SELECT flag, CAST(sum(CASE WHEN v = 1 AND target IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN v = 1 AND target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CASE WHEN sum(CASE WHEN v = 1 AND target IS NOT NULL THEN 1 ELSE 0 END) > 0 THEN
         sum(CASE WHEN v = 1 AND target = 1 THEN 1 ELSE 0 END)
           / sum(CASE WHEN v = 1 AND target IS NOT NULL THEN 1 ELSE 0 END) END AS rate
FROM l GROUP BY flag
