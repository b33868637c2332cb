-- Calls whose key was last recorded as deleted or inactive.
SELECT event_id, e.account_id, access_key_id, entity_arn, event_time, error_code IS NULL AS succeeded,
       CASE WHEN deleted THEN 'DELETED' WHEN NOT active THEN 'INACTIVE' END AS key_state,
       captured_at AS state_captured_at
FROM activity_log e
JOIN item_settings k ON resource_type = 'AccessKey' AND resource_id = access_key_id AND captured_at <= event_time
QUALIFY key_state IS NOT NULL
    AND row_number() OVER (PARTITION BY event_id ORDER BY captured_at DESC, item_seq DESC, k.account_id DESC) = 1
