-- Every identity that the listings, the recorder or the log knows, and whether they agree.
WITH recorded AS (
    SELECT account_id, resource_id AS entity_arn, captured_at AS recorded_at, deleted
    FROM config_items WHERE resource_type IN ('Role', 'User') AND captured_at <= $as_of
    QUALIFY row_number() OVER (
        PARTITION BY account_id, resource_id ORDER BY captured_at DESC, item_seq DESC, deleted DESC) = 1
), calls AS (
    SELECT account_id, entity_arn, max(event_time) AS last_call
    FROM activity_log
    WHERE event_time <= $as_of AND error_code IS NULL
        AND (contains(entity_arn, ':' || account_id || ':role/') OR contains(entity_arn, ':' || account_id || ':user/'))
    GROUP BY ALL
)
SELECT account_id, entity_arn, entity_type IS NOT NULL AS listed, recorded_at, last_call,
       CASE WHEN deleted AND last_call > recorded_at THEN 'USED_AFTER_DELETION'
            WHEN deleted AND listed THEN 'LISTED_AFTER_DELETION' WHEN deleted THEN 'DELETED'
            WHEN NOT listed THEN 'NOT_LISTED' WHEN recorded_at IS NULL THEN 'NOT_RECORDED'
            ELSE 'CONSISTENT' END AS verdict
FROM principal_inventory
FULL JOIN recorded USING (account_id, entity_arn)
FULL JOIN calls USING (account_id, entity_arn)
WHERE account_id IN (SELECT account_id FROM accounts)
