-- Each identity's shortest way to an administrator.
WITH admins AS (
    SELECT DISTINCT owner_arn AS dst FROM policy_statements
    WHERE policy_kind = 'identity' AND effect = 'Allow' AND NOT has_condition AND '*' IN resources
        AND list_has_any([lower(a) FOR a IN actions], ['*', 'iam:*'])
), nearest AS (
    SELECT * FROM (SELECT dst AS src, dst, 0 AS hops FROM admins
                   UNION ALL SELECT src, dst, hops FROM trust_paths JOIN admins USING (dst))
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY hops, dst) = 1
)
SELECT n.src AS entity_arn, n.hops, n.dst AS nearest_admin,
       (SELECT min(l.dst) FROM entity_links l JOIN nearest step ON step.src = l.dst
        WHERE l.src = n.src AND step.hops = n.hops - 1) AS next_arn
FROM nearest n
