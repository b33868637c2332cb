-- What to keep of each Allow statement of an audited principal.
WITH called AS (
    SELECT DISTINCT account_id, entity_arn AS owner_arn, service_namespace, action_name, true AS used
    FROM activity_log JOIN account_settings USING (account_id)
    WHERE error_code IS NULL AND event_time BETWEEN cutoff AND $as_of
), kept AS (
    SELECT policy_id, statement_no, count(DISTINCT service_namespace || ':' || action_name) AS n,
           list_sort(list(DISTINCT service_namespace || ':' || action_name) FILTER (used)) AS used_actions
    FROM matched_actions LEFT JOIN called USING (account_id, owner_arn, service_namespace, action_name) GROUP BY ALL
)
SELECT policy_id, statement_no, s.account_id, owner_arn, coalesce(n, 0) AS matched_count,
       coalesce(used_actions, []) AS kept_actions,
       CASE WHEN unsupported THEN 'REVIEW' WHEN len(kept_actions) = 0 THEN 'REMOVE'
            WHEN len(kept_actions) = matched_count THEN 'KEEP' ELSE 'NARROW' END AS proposal
FROM policy_statements s
JOIN audited_principals p ON p.account_id = s.account_id AND p.entity_arn = s.owner_arn
LEFT JOIN kept USING (policy_id, statement_no)
WHERE policy_kind = 'identity' AND effect = 'Allow'
