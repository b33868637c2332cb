-- Counts per principal under the two standing requests.
WITH selected AS (
    SELECT 'named' AS request_name, $as_of - to_hours(24 * 90) AS own_cutoff, * FROM audited_principals
    WHERE starts_with(entity_name, if(entity_type = 'Role', 'test-', 'admin-'))
    UNION ALL
    SELECT 'users_only', $as_of - to_hours(24 * 30), * FROM audited_principals WHERE entity_type = 'User'
)
SELECT request_name, account_id, entity_arn, entity_name, p.entity_type,
       count(*) FILTER (last_authenticated >= own_cutoff) AS used_count,
       count(*) FILTER (last_authenticated < own_cutoff) AS unused_count,
       count(*) FILTER (status = 'NEVER_ACCESSED') AS never_accessed_count,
       unused_count + never_accessed_count > 0 AS has_unused, error
FROM selected p
LEFT JOIN access_job_outcomes USING (account_id, entity_arn)
LEFT JOIN classified_access USING (account_id, entity_arn)
GROUP BY request_name, account_id, entity_arn, entity_name, p.entity_type, error
