-- Granted and lately called actions per principal and service.
WITH called AS (
    SELECT DISTINCT account_id, entity_arn, service_namespace, action_name, true AS used
    FROM activity_log JOIN account_settings USING (account_id) WHERE event_time BETWEEN cutoff AND $as_of
)
SELECT account_id, entity_arn, service_namespace, count(*) AS granted_count, count(used) AS used_count,
       coalesce(list(action_name ORDER BY action_name) FILTER (used IS NULL), []) AS unused_action_names
FROM (SELECT *, owner_arn AS entity_arn FROM granted_actions)
JOIN audited_principals USING (account_id, entity_arn)
LEFT JOIN called USING (account_id, entity_arn, service_namespace, action_name)
GROUP BY ALL
