-- Stored and fresh exposures side by side.
WITH stored AS (
    SELECT account_id, resource_arn, principal_type, principal, list(finding_id ORDER BY finding_id) AS ids,
           max(updated_at) AS updated_at
    FROM current_findings SEMI JOIN accounts USING (account_id)
    WHERE principal IS NOT NULL AND principal_type IS NOT NULL GROUP BY ALL
), fresh AS (
    SELECT DISTINCT account_id, resource_arn, principal_type, principal, true AS seen FROM external_access_scan
), unreadable AS (
    SELECT [account_id, owner_arn] FROM policies
    WHERE json_type(try_cast(policy_text AS JSON)) IS DISTINCT FROM 'OBJECT'
)
SELECT account_id, resource_arn, principal_type, principal,
       CASE WHEN ids IS NULL THEN 'NEW' WHEN seen THEN 'OPEN'
            WHEN [account_id, resource_arn] IN (FROM unreadable) THEN 'UNVERIFIED' ELSE 'RESOLVED' END AS finding_state,
       coalesce(ids, []) AS finding_ids, if(seen, $as_of, updated_at) AS last_seen_at
FROM stored FULL JOIN fresh USING (account_id, resource_arn, principal_type, principal)
