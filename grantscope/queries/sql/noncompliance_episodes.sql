-- Each failing item after a passing one, until the next passing one.
SELECT account_id, resource_id, rule_name, item_seq AS first_item_seq, captured_at AS started_at,
       min(captured_at) FILTER (NOT fails) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_at,
       (epoch_us(coalesce(ended_at, $as_of)) - epoch_us(captured_at)) // 1000000 AS duration_seconds
FROM item_rule_results WHERE resource_type <> 'AccessKey'
WINDOW history AS (PARTITION BY account_id, resource_id, rule_name ORDER BY captured_at, item_seq)
QUALIFY fails AND NOT lag(fails, 1, false) OVER history
