-- Who may assume which role.
SELECT account_id, owner_arn AS role_arn, principal AS source,
       CASE WHEN principal = '*' THEN 'PUBLIC'
            WHEN regexp_full_match(principal, '\d{12}') OR ends_with(principal, ':root') THEN 'ACCOUNT'
            ELSE 'ENTITY' END AS source_kind,
       principal_account AS source_account, bool_and(has_condition) AS always_conditional
FROM statement_principals
WHERE policy_kind = 'trust' AND effect = 'Allow' AND principal_type = 'AWS'
    AND list_has_any([lower(a) FOR a IN actions], ['sts:assumerole', 'sts:*', '*'])
GROUP BY ALL
