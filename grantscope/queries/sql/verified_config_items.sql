-- The first valid delivery of each configuration item in a file that has its listed hash.
SELECT * EXCLUDE (n) FROM delivered_item_copies SEMI JOIN verified_files USING (file_path)
QUALIFY row_number() OVER (
    PARTITION BY account_id, resource_type, resource_id, item_seq ORDER BY delivered_at, file_path, n) = 1
