-- Recorded items, and the delivered ones that are not among them.
SELECT DISTINCT *, NULL::VARCHAR AS file_path FROM config_items
UNION ALL
SELECT * FROM delivered_items ANTI JOIN config_items USING (account_id, resource_type, resource_id, item_seq)
