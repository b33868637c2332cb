-- The last successful assumption under each trust edge of a registered account.
SELECT e.account_id, role_arn, source, source_kind, max(event_time) AS last_assumed_at,
       CASE WHEN last_assumed_at IS NULL THEN 'NEVER_ACCESSED'
            WHEN last_assumed_at < cutoff THEN 'UNUSED' ELSE 'USED' END AS status
FROM role_trust_edges e
JOIN account_settings USING (account_id)
LEFT JOIN (FROM activity_log WHERE action_name = 'AssumeRole' AND error_code IS NULL AND event_time <= $as_of)
    ON resource_arn = role_arn AND entity_arn IS NOT NULL
    AND CASE source_kind WHEN 'PUBLIC' THEN true WHEN 'ENTITY' THEN entity_arn = source
             ELSE split_part(entity_arn, ':', 5) = source_account END
GROUP BY e.account_id, role_arn, source, source_kind, cutoff
