-- Temporary keys, reached from the calls that begin chains; keys in or behind a loop are never reached.
WITH RECURSIVE issued AS (
    SELECT * FROM activity_log WHERE error_code IS NULL AND issued_key_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issued_key_id ORDER BY event_time, event_id) = 1
), chains AS (
    SELECT issued_key_id, entity_arn AS origin_arn, access_key_id AS origin_key_id, 1 AS hops
    FROM issued i ANTI JOIN issued parent ON parent.issued_key_id = i.access_key_id
    UNION ALL
    SELECT i.issued_key_id, origin_arn, origin_key_id, hops + 1
    FROM chains c JOIN issued i ON i.access_key_id = c.issued_key_id
)
SELECT issued_key_id, resource_arn AS role_arn, origin_arn, origin_key_id, hops,
       (SELECT count(DISTINCT event_id) FROM activity_log e WHERE e.access_key_id = i.issued_key_id) AS calls
FROM issued i LEFT JOIN chains USING (issued_key_id)
