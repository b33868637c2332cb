-- Top-level settings that differ between consecutive items; values are compared as sets of leaves.
WITH steps AS (
    SELECT *,
           row_number() OVER (PARTITION BY account_id, resource_type, resource_id ORDER BY captured_at, item_seq) AS n
    FROM item_settings QUALIFY NOT deleted AND doc IS NOT NULL
), settings AS (
    SELECT account_id, resource_type, resource_id, n, member.key AS setting, member.value::VARCHAR AS json,
           (SELECT list_sort(list([fullkey, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN atom::DOUBLE::VARCHAR
                                                 ELSE coalesce(atom::VARCHAR, type) END]))
            FROM json_tree(member.value)) AS leaves
    FROM steps, json_each(doc) member WHERE member.type <> 'NULL'
), pairs AS (
    SELECT account_id, resource_type, resource_id, n, setting, earlier.json AS old_json, later.json AS new_json
    FROM (SELECT * REPLACE (n + 1 AS n) FROM settings) earlier
    FULL JOIN settings later USING (account_id, resource_type, resource_id, n, setting)
    WHERE earlier.leaves IS DISTINCT FROM later.leaves
)
SELECT account_id, resource_type, resource_id, item_seq, setting, captured_at,
       CASE WHEN old_json IS NULL THEN 'ADDED' WHEN new_json IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change_kind,
       old_json, new_json
FROM pairs
JOIN steps USING (account_id, resource_type, resource_id, n)
SEMI JOIN (SELECT * REPLACE (n + 1 AS n) FROM steps) USING (account_id, resource_type, resource_id, n)
