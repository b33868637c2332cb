-- The services of the roles that each principal reaches, and their last use in sessions that go back to it.
WITH RECURSIVE issued AS (
    SELECT * FROM activity_log WHERE error_code IS NULL AND issued_key_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issued_key_id ORDER BY event_time, event_id) = 1
), chains AS (
    SELECT issued_key_id AS session_key, entity_arn AS source_arn, access_key_id AS next_key FROM issued
    UNION
    SELECT session_key, entity_arn, access_key_id FROM chains JOIN issued ON issued_key_id = next_key
), uses AS (
    SELECT source_arn, entity_arn AS role_arn, service_namespace, max(event_time) AS used_at
    FROM activity_log JOIN chains ON session_key = access_key_id WHERE event_time <= $as_of GROUP BY ALL
)
SELECT p.account_id, entity_arn, service_namespace, count(DISTINCT role_arn) AS role_count,
       first(role_arn ORDER BY hops, role_arn) AS nearest_role, min(hops) AS hops, max(used_at) AS last_used_at,
       CASE WHEN last_used_at IS NULL THEN 'NEVER_ACCESSED'
            WHEN last_used_at < cutoff THEN 'UNUSED' ELSE 'USED' END AS status
FROM audited_principals p
JOIN role_reachability ON source_arn = entity_arn
JOIN granted_services ON owner_arn = role_arn
LEFT JOIN uses USING (source_arn, role_arn, service_namespace)
GROUP BY p.account_id, entity_arn, service_namespace, cutoff
