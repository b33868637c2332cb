-- Every valid delivery of an event; n is its place in the file.
SELECT try_cast(record ->> 'event_id' AS BIGINT) AS event_id, account_id,
       try_cast(texts['event_time'] AS TIMESTAMPTZ) AS event_time, texts['event_region'] AS event_region,
       texts['entity_arn'] AS entity_arn, texts['service_namespace'] AS service_namespace,
       texts['action_name'] AS action_name, texts['resource_arn'] AS resource_arn,
       texts['access_key_id'] AS access_key_id, texts['issued_key_id'] AS issued_key_id,
       texts['source_ip'] AS source_ip, texts['error_code'] AS error_code, file_path, delivered_at, n
FROM delivered_records
WHERE feed = 'CloudTrail' AND json_type(record, 'event_id') LIKE '%BIGINT'
    AND regexp_full_match(texts['event_time'], $iso_time) AND event_time IS NOT NULL
    AND event_region || service_namespace || action_name IS NOT NULL
