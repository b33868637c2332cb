-- Registered accounts grouped by chains of cross-account trust.
WITH RECURSIVE pairs AS (
    SELECT account_id AS a, source_account AS b FROM role_trust_edges
    WHERE a <> b AND a IN (SELECT account_id FROM accounts) AND b IN (SELECT account_id FROM accounts)
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reach(account_id, other) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT account_id, b FROM reach JOIN links ON a = other
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = account_id) AS linked_accounts
FROM reach GROUP BY account_id
