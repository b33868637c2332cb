-- Permissions of settled principals that neither report nor log shows as used.
SELECT account_id, entity_arn, service_namespace, max(last_authenticated) AS reported_at,
       max(last_event_time) AS logged_at,
       (SELECT coalesce(sum(silent_hours), 0)::BIGINT FROM trail_silences s WHERE s.account_id = c.account_id)
           AS silent_hours
FROM classified_access c
JOIN audited_principals USING (account_id, entity_arn)
LEFT JOIN last_activity USING (account_id, entity_arn, service_namespace)
WHERE create_date IS NULL OR create_date < cutoff
GROUP BY account_id, entity_arn, service_namespace
HAVING NOT bool_or(status = 'USED' OR coalesce(last_event_time >= cutoff, false))
