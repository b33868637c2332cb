-- The parsed latest item of every resource that exists at the audit time.
SELECT * FROM item_settings WHERE captured_at <= $as_of
QUALIFY NOT deleted AND row_number() OVER (
    PARTITION BY account_id, resource_type, resource_id ORDER BY captured_at DESC, item_seq DESC) = 1
