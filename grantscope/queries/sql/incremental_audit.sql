-- The counters of the log-based audit per account.
SELECT account_id,
       count(DISTINCT entity_arn) FILTER (entity_type = 'Role') AS total_roles_audited,
       count(DISTINCT entity_arn) FILTER (entity_type = 'User') AS total_users_audited,
       count(DISTINCT entity_arn) FILTER (entity_type = 'Role' AND status <> 'USED') AS roles_with_unused_permissions,
       count(DISTINCT entity_arn) FILTER (entity_type = 'User' AND status <> 'USED') AS users_with_unused_permissions,
       count(*) FILTER (status <> 'USED') AS total_unused_service_permissions,
       count(*) FILTER (status = 'NEVER_ACCESSED') AS never_accessed_permissions
FROM accounts
LEFT JOIN audited_principals USING (account_id)
LEFT JOIN log_based_access USING (account_id, entity_arn)
GROUP BY account_id
