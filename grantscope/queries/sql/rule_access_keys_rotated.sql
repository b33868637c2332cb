-- The age of every key that is not known to be inactive.
SELECT account_id, resource_id AS key_id, key_owner AS entity_arn, created_at,
       floor((epoch_us($as_of) - epoch_us(created_at)) / $day)::BIGINT AS age_days,
       CASE WHEN active IS NULL OR created_at IS NULL THEN 'INSUFFICIENT_DATA'
            WHEN created_at < $as_of - to_hours(24 * 90) THEN 'NON_COMPLIANT' ELSE 'COMPLIANT' END AS compliance
FROM current_settings SEMI JOIN accounts USING (account_id)
WHERE resource_type = 'AccessKey' AND active IS NOT FALSE
