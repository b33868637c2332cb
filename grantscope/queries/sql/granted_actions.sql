-- Allowed catalog actions that no blanket denial takes away.
SELECT account_id, owner_arn, service_namespace, action_name,
       bool_and(has_condition) FILTER (effect = 'Allow') AS only_conditional
FROM matched_actions WHERE action_name IS NOT NULL
GROUP BY ALL
HAVING bool_or(effect = 'Allow') AND NOT bool_or(effect = 'Deny' AND NOT has_condition AND '*' IN resources)
