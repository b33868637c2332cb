-- Services that users hold through their groups, and their use.
WITH memberships AS (
    SELECT account_id, resource_id AS entity_arn, unnest(doc ->> '$.groups[*]') AS owner_arn
    FROM current_settings WHERE resource_type = 'User'
), inherited AS (
    SELECT account_id, entity_arn, service_namespace, list_sort(list(DISTINCT owner_arn)) AS via_groups
    FROM memberships JOIN granted_services USING (account_id, owner_arn) GROUP BY ALL
)
SELECT i.*, own.service_name IS NOT NULL AS also_direct, last_event_time,
       CASE WHEN last_event_time IS NULL THEN 'NEVER_ACCESSED'
            WHEN last_event_time < $as_of - to_hours(24 * 90) THEN 'UNUSED' ELSE 'USED' END AS status
FROM inherited i
LEFT JOIN (SELECT *, owner_arn AS entity_arn FROM granted_services) own
    USING (account_id, entity_arn, service_namespace)
LEFT JOIN last_activity USING (account_id, entity_arn, service_namespace)
