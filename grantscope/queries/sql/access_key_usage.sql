-- The calls made with each active key.
SELECT k.account_id, resource_id AS key_id, key_owner AS entity_arn, count(DISTINCT event_id) AS calls,
       max(event_time) AS last_used_at,
       first(service_namespace ORDER BY event_time DESC, event_id DESC) AS last_service,
       CASE WHEN calls = 0 THEN 'NEVER_ACCESSED' WHEN last_used_at < cutoff THEN 'UNUSED' ELSE 'USED' END AS status
FROM current_settings k
JOIN account_settings USING (account_id)
LEFT JOIN activity_log ON access_key_id = resource_id AND event_time <= $as_of
WHERE resource_type = 'AccessKey' AND active
GROUP BY k.account_id, resource_id, key_owner, cutoff
