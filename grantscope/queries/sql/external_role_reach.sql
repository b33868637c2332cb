-- The roles that each outsider reaches, and whether it needs a condition to hold.
WITH RECURSIVE edges AS (
    SELECT * FROM role_trust_edges SEMI JOIN accounts USING (account_id)
), paths(outsider, role_arn, free, hops) USING KEY (outsider, role_arn, free) AS (
    SELECT DISTINCT if(source = '*', '*', source_account), role_arn, NOT always_conditional, 1 FROM edges
    WHERE source = '*' OR source_account NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT * FROM (SELECT DISTINCT p.outsider, e.role_arn, p.free AND NOT e.always_conditional AS free, p.hops + 1
                   FROM paths p JOIN edges e ON e.source = p.role_arn AND e.source_kind = 'ENTITY')
    ANTI JOIN recurring.paths USING (outsider, role_arn, free)
)
SELECT outsider, role_arn, min(hops) AS hops, bool_or(free) AS without_condition FROM paths GROUP BY ALL
