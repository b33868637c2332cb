-- The rules that each resource's latest item fails.
SELECT account_id, resource_id, rule_name, captured_at FROM item_rule_results
QUALIFY fails AND row_number() OVER (
    PARTITION BY account_id, resource_id, rule_name ORDER BY captured_at DESC, item_seq DESC) = 1
