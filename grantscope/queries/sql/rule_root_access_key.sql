-- Whether the root identity is free of access keys.
SELECT account_id, 'iam-root-access-key-check' AS rule_name, captured_at,
       CASE WHEN root_keys > 0 THEN 'NON_COMPLIANT' WHEN root_keys <= 0 THEN 'COMPLIANT'
            ELSE 'INSUFFICIENT_DATA' END AS compliance
FROM account_security
