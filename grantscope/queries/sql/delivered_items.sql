-- The first valid delivery of each configuration item.
SELECT * EXCLUDE (delivered_at, n) FROM delivered_item_copies
QUALIFY row_number() OVER (
    PARTITION BY account_id, resource_type, resource_id, item_seq ORDER BY delivered_at, file_path, n) = 1
