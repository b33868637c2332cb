-- Every valid delivery of a configuration item; n is its place in the file.
SELECT account_id, texts['resource_type'] AS resource_type, texts['resource_id'] AS resource_id,
       try_cast(record ->> 'item_seq' AS BIGINT) AS item_seq,
       try_cast(texts['captured_at'] AS TIMESTAMPTZ) AS captured_at, (record ->> 'deleted') = 'true' AS deleted,
       texts['config_text'] AS config_text, file_path, delivered_at, n
FROM delivered_records
WHERE feed = 'Config' AND json_type(record, 'item_seq') LIKE '%BIGINT' AND json_type(record, 'deleted') = 'BOOLEAN'
    AND regexp_full_match(texts['captured_at'], $iso_time) AND captured_at IS NOT NULL
    AND resource_type || resource_id IS NOT NULL
