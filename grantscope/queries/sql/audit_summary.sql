-- The counters of each account.
SELECT account_id,
       count(*) FILTER (entity_type = 'Role') AS total_roles_audited,
       count(*) FILTER (entity_type = 'User') AS total_users_audited,
       count(*) FILTER (entity_type = 'Role' AND has_unused) AS roles_with_unused_permissions,
       count(*) FILTER (entity_type = 'User' AND has_unused) AS users_with_unused_permissions,
       coalesce(sum(unused_permissions), 0)::BIGINT AS total_unused_service_permissions,
       coalesce(sum(never_accessed_count), 0)::BIGINT AS never_accessed_permissions,
       count(error) AS entities_with_errors
FROM accounts LEFT JOIN entity_unused_counts USING (account_id)
GROUP BY account_id
