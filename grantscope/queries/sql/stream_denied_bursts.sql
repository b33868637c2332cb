-- Ten or more denied calls of one caller in a ten-minute window.
SELECT account_id, entity_arn, to_timestamp(epoch_us(event_time) // 600000000 * 600) AS window_start,
       count(DISTINCT event_id) AS denied_calls, count(DISTINCT service_namespace) AS service_count
FROM activity_log WHERE entity_arn IS NOT NULL AND error_code = 'AccessDenied'
GROUP BY ALL HAVING denied_calls >= 10
