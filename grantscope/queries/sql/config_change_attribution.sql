-- The last successful changing call within 15 minutes before each item.
WITH changing AS (
    SELECT service_namespace, a.action_name FROM service_catalog, unnest(actions) AS t(a)
    WHERE a.access_level IN ('Write', 'Permissions', 'Tagging')
), causes AS (
    SELECT * FROM activity_log SEMI JOIN changing USING (service_namespace, action_name) WHERE error_code IS NULL
)
SELECT i.account_id, resource_type, resource_id, item_seq, captured_at, event_id, event_time, entity_arn, action_name
FROM config_items i
LEFT JOIN causes c ON c.account_id = i.account_id AND resource_arn = resource_id
    AND event_time BETWEEN captured_at - to_minutes(15) AND captured_at
QUALIFY row_number() OVER (
    PARTITION BY i.account_id, resource_type, resource_id, item_seq ORDER BY event_time DESC, event_id DESC) = 1
