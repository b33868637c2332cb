-- Counts and verdicts per account for each rule and for the pack.
WITH results AS (
    SELECT account_id, 'iam-password-policy' AS rule, compliance FROM rule_password_policy
    UNION ALL SELECT account_id, rule_name, compliance FROM rule_root_account
    UNION ALL SELECT account_id, 'iam-user-no-policies-check', compliance
              FROM accounts LEFT JOIN rule_user_no_policies USING (account_id)
    UNION ALL SELECT account_id, 'access-keys-rotated', compliance
              FROM accounts LEFT JOIN rule_access_keys_rotated USING (account_id)
)
SELECT account_id, coalesce(rule, 'iam-best-practices') AS rule_name,
       count(*) FILTER (compliance = 'COMPLIANT') AS compliant,
       count(*) FILTER (compliance = 'NON_COMPLIANT') AS non_compliant,
       count(*) FILTER (compliance = 'INSUFFICIENT_DATA') AS insufficient_data,
       CASE WHEN non_compliant > 0 THEN 'NON_COMPLIANT' WHEN insufficient_data > 0 THEN 'INSUFFICIENT_DATA'
            ELSE 'COMPLIANT' END AS verdict
FROM results GROUP BY account_id, ROLLUP (rule)
