-- The catalog services that each owner's Allow statements name.
WITH named AS (
    SELECT account_id, owner_arn, unnest(actions) AS action FROM policy_statements
    WHERE policy_kind = 'identity' AND effect = 'Allow'
)
SELECT account_id, owner_arn, service_namespace, service_name, bool_and(action = '*') AS only_by_star
FROM named JOIN service_catalog ON action = '*' OR starts_with(lower(action), service_namespace || ':')
GROUP BY ALL
