-- Entitled and active principals per resource and access level, from all pairs of principal and resource.
WITH resources AS (
    SELECT DISTINCT account_id, resource_id AS resource_arn, split_part(resource_id, ':', 3) AS service_namespace
    FROM current_settings SEMI JOIN accounts USING (account_id)
), known AS (
    SELECT service_namespace, unnest(actions, recursive := true)
    FROM service_catalog SEMI JOIN resources USING (service_namespace)
), raw AS (
    SELECT p.*, try_cast(policy_text AS JSON) -> '$.Statement' AS body,
           if(json_type(body) = 'ARRAY', body -> statement_no, body) AS s
    FROM policy_statements p JOIN policies USING (policy_id)
    WHERE p.policy_kind = 'identity' AND (effect = 'Allow' OR effect = 'Deny' AND NOT has_condition)
), rules AS (
    SELECT account_id, owner_arn, effect,
           [[regexp_replace(pattern, '([\\%_])', '\\\1', 'g').translate('*?', '%_') FOR pattern IN patterns]
            FOR patterns IN [actions, resources] || [
                if(json_type(v) IN ('ARRAY', 'VARCHAR'),
                   [x ->> '$' FOR x IN list_append(v -> '$[*]', v) IF json_type(x) = 'VARCHAR'], NULL)
                FOR v IN [s -> 'NotAction', s -> 'NotResource']]] AS fields
    FROM raw
), named AS (
    SELECT *, [len([p FOR p IN patterns IF p = '%' OR starts_with(lower(p), service_namespace || ':')
                    AND like_escape(lower(service_namespace || ':' || action_name), lower(p), '\')])
               FOR patterns IN [fields[1], fields[3]]] AS action_hits
    FROM rules, known
    WHERE action_name IS NOT NULL AND (action_hits[1] > 0 OR action_hits[2] = 0)
), owners AS (
    SELECT p.account_id, entity_arn, cutoff,
           unnest(list_append(coalesce(doc ->> '$.groups[*]', []), entity_arn)) AS owner_arn
    FROM audited_principals p
    LEFT JOIN current_settings c ON c.account_id = p.account_id AND resource_id = entity_arn AND resource_type = 'User'
), held AS (
    SELECT account_id, entity_arn, cutoff, resource_arn, service_namespace, action_name
    FROM owners JOIN named USING (account_id, owner_arn) JOIN resources USING (account_id, service_namespace)
    WHERE len([p FOR p IN fields[2] IF like_escape(resource_arn, p, '\')]) > 0
        OR len([p FOR p IN fields[4] IF like_escape(resource_arn, p, '\')]) = 0
    GROUP BY ALL HAVING bool_and(effect = 'Allow')
), calls AS (
    SELECT account_id, entity_arn, resource_arn, service_namespace, action_name, max(event_time) AS last_call
    FROM activity_log WHERE error_code IS NULL AND event_time <= $as_of GROUP BY ALL
)
SELECT account_id, resource_arn, access_level, count(DISTINCT entity_arn) AS entitled,
       count(DISTINCT entity_arn) FILTER (last_call >= cutoff) AS active
FROM resources
JOIN known USING (service_namespace)
LEFT JOIN held USING (account_id, resource_arn, service_namespace, action_name)
LEFT JOIN calls USING (account_id, entity_arn, resource_arn, service_namespace, action_name)
WHERE access_level IS NOT NULL
GROUP BY ALL
