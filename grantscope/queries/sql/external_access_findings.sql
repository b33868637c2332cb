-- Public and cross-account principals in resource and trust policies.
SELECT policy_id, statement_no, principal_type, principal, account_id, owner_arn AS resource_arn, sid,
       principal_account, principal = '*' AS is_public, has_condition, actions
FROM statement_principals SEMI JOIN accounts USING (account_id)
WHERE effect = 'Allow' AND policy_kind IN ('resource', 'trust') AND principal_type <> 'Service'
    AND (principal = '*' OR principal_account <> account_id)
