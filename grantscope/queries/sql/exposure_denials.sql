-- The denials that name the principal of each finding, over both tables of policies.
WITH documents AS (
    SELECT *, try_cast(policy_text AS JSON) -> '$.Statement' AS body,
           if(json_type(body) = 'ARRAY', body -> '$[*]', [body]) AS statements
    FROM (SELECT * FROM perimeter_policies UNION ALL SELECT * FROM policies ANTI JOIN perimeter_policies USING (policy_id))
), statements AS (
    SELECT policy_id, (n - 1)::INT AS statement_no, account_id, owner_arn, policy_kind, s, s ->> 'Effect' AS effect,
           coalesce(json_type(s, 'NotPrincipal') = 'OBJECT' OR (s ->> 'NotPrincipal') = '*', false) AS negated
    FROM documents, unnest(statements) WITH ORDINALITY AS t(s, n)
    WHERE list_bool_and([json_type(x) = 'OBJECT' FOR x IN statements])
), fields AS (
    SELECT *, if((s ->> field) = '*' OR negated AND effect = 'Allow', '{"AWS": "*"}'::JSON, s -> field) AS who
    FROM statements, unnest(['Principal', 'NotPrincipal']) AS t(field)
), named AS (
    SELECT DISTINCT policy_id, statement_no, field, principal_type, x ->> '$' AS principal,
           nullif(regexp_extract(principal, '^(?:[^:]*:){4}(\d{12})(?::|$)', 1)
                  || regexp_extract(principal, '^\d{12}$'), '') AS principal_account
    FROM fields, unnest(json_keys(who)) AS k(principal_type),
         unnest(list_append(who -> principal_type -> '$[*]', who -> principal_type)) AS v(x)
    WHERE json_type(x) = 'VARCHAR'
), tests AS (
    SELECT policy_id, statement_no, operator, name, s -> 'Condition' -> operator -> name AS tested,
           [x ->> '$' FOR x IN list_append(tested -> '$[*]', tested) IF json_type(x) = 'VARCHAR'] AS listed
    FROM statements, unnest(json_keys(s, 'Condition')) AS o(operator),
         unnest(json_keys(s -> 'Condition' -> operator)) AS k(name)
), pairs AS (
    SELECT f.* EXCLUDE (field), d.policy_id AS deny_policy_id, d.statement_no AS deny_statement_no
    FROM named f
    JOIN statements a USING (policy_id, statement_no)
    JOIN statements d USING (account_id, owner_arn)
    LEFT JOIN named v ON v.policy_id = d.policy_id AND v.statement_no = d.statement_no AND (
        v.principal = f.principal OR v.principal_type = 'AWS' AND (v.principal = '*'
            OR v.principal_account = f.principal_account AND regexp_matches(v.principal, '^\d{12}$|:root$')))
    WHERE a.effect = 'Allow' AND d.effect = 'Deny' AND a.policy_kind IN ('resource', 'trust') AND f.field = 'Principal'
        AND f.principal_type <> 'Service' AND (f.principal = '*' OR f.principal_account <> account_id)
        AND account_id IN (SELECT account_id FROM accounts)
    GROUP BY ALL
    HAVING bool_or(v.field = 'Principal') OR bool_or(d.negated) AND count(v.field) = 0
), outcomes AS (
    SELECT p.*, CASE WHEN operator IS NULL THEN true
                     WHEN operator = 'Bool' AND name = 'aws:SecureTransport' THEN false
                     WHEN operator IN ('StringEquals', 'StringNotEquals')
                         AND name IN ('aws:PrincipalAccount', 'aws:SourceAccount')
                         THEN coalesce(list_contains(listed, principal_account), false) = (operator = 'StringEquals')
                END AS holds
    FROM pairs p LEFT JOIN tests t ON t.policy_id = deny_policy_id AND t.statement_no = deny_statement_no
)
SELECT * EXCLUDE (holds, principal_account),
       CASE WHEN NOT bool_and(holds) THEN 'FAILS' WHEN count(holds) < count(*) THEN 'UNKNOWN' ELSE 'HOLDS' END
           AS condition_state
FROM outcomes GROUP BY ALL
