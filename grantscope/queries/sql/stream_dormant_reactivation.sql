-- Uses of a service more than the account's threshold after the one before.
SELECT account_id, entity_arn, service_namespace, event_time AS reactivated_at,
       lag(event_time) OVER (PARTITION BY account_id, entity_arn, service_namespace ORDER BY event_time)
           AS previous_use_at,
       (epoch_us(event_time) - epoch_us(previous_use_at)) // $day AS idle_days
FROM (SELECT DISTINCT account_id, entity_arn, service_namespace, event_time FROM activity_log)
JOIN account_settings USING (account_id)
WHERE entity_arn IS NOT NULL
QUALIFY epoch_us(event_time) - epoch_us(previous_use_at) > threshold_days * $day
