-- Every evaluation of the five rules.
SELECT account_id, 'iam-password-policy' AS rule_name, account_id AS resource_id, compliance FROM rule_password_policy
UNION ALL SELECT account_id, rule_name, account_id, compliance FROM rule_root_account
UNION ALL SELECT account_id, 'iam-user-no-policies-check', entity_arn, compliance FROM rule_user_no_policies
UNION ALL SELECT account_id, 'access-keys-rotated', key_id, compliance FROM rule_access_keys_rotated
