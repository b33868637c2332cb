-- Each account's unused totals under five thresholds.
WITH choices AS (SELECT account_id, unnest([30, 60, 90, 180, 365]) AS threshold_days FROM accounts)
SELECT a.account_id, threshold_days,
       count(DISTINCT entity_arn) FILTER (entity_type = 'Role') AS roles_with_unused_permissions,
       count(DISTINCT entity_arn) FILTER (entity_type = 'User') AS users_with_unused_permissions,
       count(entity_arn) AS total_unused_service_permissions
FROM choices a
LEFT JOIN classified_access c ON c.account_id = a.account_id
    AND coalesce(last_authenticated < $as_of - to_hours(24 * threshold_days), true)
GROUP BY ALL
