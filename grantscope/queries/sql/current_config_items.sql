-- The state of every existing resource.
SELECT account_id, resource_type, resource_id, item_seq, captured_at, config_text FROM current_settings
