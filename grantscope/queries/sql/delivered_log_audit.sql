-- The counters of the log-based audit once the delivered events have joined the log.
WITH gained AS (
    SELECT * FROM ingest_activity_files ANTI JOIN activity_log USING (event_id)
), gained_uses AS (
    SELECT account_id, entity_arn, service_namespace, max(event_time) AS gained_use
    FROM gained WHERE event_time <= $as_of GROUP BY ALL
), grants AS (
    SELECT account_id, entity_arn, entity_type, status <> 'USED' AS was_idle,
           was_idle AND NOT coalesce(gained_use >= cutoff, false) AS idle,
           status = 'NEVER_ACCESSED' AND gained_use IS NULL AS never
    FROM audited_principals
    LEFT JOIN log_based_access USING (account_id, entity_arn)
    LEFT JOIN gained_uses USING (account_id, entity_arn, service_namespace)
), unreadable AS (
    SELECT regexp_extract(file_path, '^AWSLogs/([^/]*)/CloudTrail/', 1) AS account_id
    FROM log_files WHERE json_type(try_cast(file_text AS JSON), '$.Records') IS DISTINCT FROM 'ARRAY'
)
SELECT a.account_id,
       count(DISTINCT entity_arn) FILTER (entity_type = 'Role') AS total_roles_audited,
       count(DISTINCT entity_arn) FILTER (entity_type = 'User') AS total_users_audited,
       count(DISTINCT entity_arn) FILTER (entity_type = 'Role' AND idle) AS roles_with_unused_permissions,
       count(DISTINCT entity_arn) FILTER (entity_type = 'User' AND idle) AS users_with_unused_permissions,
       count(*) FILTER (idle) AS total_unused_service_permissions,
       count(*) FILTER (never) AS never_accessed_permissions,
       (SELECT count(*) FROM gained WHERE gained.account_id = a.account_id) AS loaded_events,
       (SELECT count(*) FROM unreadable WHERE unreadable.account_id = a.account_id) AS unreadable_files,
       count(*) FILTER (was_idle AND NOT idle) AS cleared_permissions
FROM accounts a LEFT JOIN grants USING (account_id)
GROUP BY a.account_id
