-- Used permissions that lapse within seven days.
SELECT account_id, entity_arn, service_pos, service_namespace, last_authenticated,
       last_authenticated + to_hours(24 * threshold_days) AS used_until,
       max(used_until) OVER (PARTITION BY account_id, entity_arn) < $as_of + to_hours(168) AS becomes_dormant
FROM classified_access JOIN account_settings USING (account_id)
WHERE status = 'USED'
QUALIFY used_until < $as_of + to_hours(168)
