-- Whether the root identity has multi-factor authentication.
SELECT account_id, 'root-account-mfa-enabled' AS rule_name, captured_at,
       CASE WHEN root_mfa THEN 'COMPLIANT' WHEN NOT root_mfa THEN 'NON_COMPLIANT'
            ELSE 'INSUFFICIENT_DATA' END AS compliance
FROM account_security
