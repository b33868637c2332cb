-- The use of each cross-account share.
WITH uses AS (
    SELECT *, split_part(entity_arn, ':', 5) AS principal_account FROM activity_log
    WHERE error_code IS NULL AND event_time <= $as_of
)
SELECT account_id, resource_arn, principal_account, count(DISTINCT event_id) AS calls, max(event_time) AS last_used_at,
       CASE WHEN calls = 0 THEN 'NEVER_ACCESSED' WHEN last_used_at < cutoff THEN 'UNUSED' ELSE 'USED' END AS status
FROM external_access_findings
JOIN account_settings USING (account_id)
LEFT JOIN uses USING (account_id, resource_arn, principal_account)
WHERE NOT is_public GROUP BY account_id, resource_arn, principal_account, cutoff
