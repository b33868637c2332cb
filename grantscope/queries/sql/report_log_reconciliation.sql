-- Permissions that exactly one of report and log shows as used.
SELECT account_id, entity_arn, service_namespace, reported_at, last_event_time AS logged_at,
       if(last_event_time >= cutoff, 'USED_IN_LOG_ONLY', 'USED_IN_REPORT_ONLY') AS verdict
FROM (SELECT account_id, entity_arn, service_namespace, max(last_authenticated) AS reported_at
      FROM classified_access GROUP BY ALL)
JOIN account_settings USING (account_id)
LEFT JOIN last_activity USING (account_id, entity_arn, service_namespace)
WHERE coalesce(reported_at >= cutoff, false) <> coalesce(last_event_time >= cutoff, false)
