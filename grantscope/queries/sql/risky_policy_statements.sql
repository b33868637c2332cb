-- Each risk of each identity Allow statement, with the actions behind it.
WITH signs AS (
    SELECT policy_id, statement_no, pattern,
           unnest([if(pattern = '*' AND '*' IN resources, 'FULL_ADMIN', NULL),
                   if(ends_with(pattern, ':*'), 'SERVICE_WILDCARD', NULL),
                   if(access_level = 'Permissions' AND '*' IN resources, 'CHANGES_PERMISSIONS', NULL),
                   if(action_name IS NULL, 'UNKNOWN_ACTION', NULL)]) AS risk
    FROM matched_actions
), risks AS (
    SELECT policy_id, statement_no, risk, list_sort(list(DISTINCT pattern)) AS evidence
    FROM signs WHERE risk IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT policy_id, statement_no, 'UNSUPPORTED', [] FROM policy_statements WHERE unsupported
)
SELECT policy_id, statement_no, risk, account_id, owner_arn, evidence, has_condition
FROM risks JOIN policy_statements USING (policy_id, statement_no)
WHERE policy_kind = 'identity' AND effect = 'Allow'
