-- The latest item of every resource, deleted ones included.
SELECT * FROM config_items
QUALIFY row_number() OVER (
    PARTITION BY account_id, resource_type, resource_id ORDER BY captured_at DESC, item_seq DESC) = 1
