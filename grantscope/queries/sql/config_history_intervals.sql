-- Unbroken runs of items with the same text.
WITH marked AS (
    SELECT *, lead(captured_at) OVER history AS next_at, row_number() OVER history AS n,
           n - row_number() OVER (PARTITION BY account_id, resource_type, resource_id, deleted, config_text
                                  ORDER BY captured_at, item_seq) AS run
    FROM (SELECT DISTINCT * FROM config_items)
    WINDOW history AS (PARTITION BY account_id, resource_type, resource_id ORDER BY captured_at, item_seq)
)
SELECT account_id, resource_type, resource_id, arg_min(item_seq, n) AS first_item_seq, min(captured_at) AS valid_from,
       arg_max_null(next_at, n) AS valid_to, count(*) AS item_count, config_text
FROM marked WHERE NOT deleted GROUP BY account_id, resource_type, resource_id, config_text, run
