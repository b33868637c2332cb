-- Each caller's last use of each service, without a time limit.
SELECT account_id, entity_arn, service_namespace, max(event_time) AS last_event_time
FROM activity_log WHERE entity_arn IS NOT NULL GROUP BY ALL
