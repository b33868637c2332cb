-- Whether each item up to the audit time fails each rule that applies to it.
SELECT account_id, resource_type, resource_id, item_seq, captured_at, r.name AS rule_name,
       coalesce(r.fails AND NOT deleted, false) AS fails
FROM item_settings, unnest([
    {name: 'root-account-mfa-enabled', kind: 'AccountSecurity', fails: NOT root_mfa},
    {name: 'iam-root-access-key-check', kind: 'AccountSecurity', fails: root_keys > 0},
    {name: 'iam-password-policy', kind: 'AccountSecurity', fails: NOT has_password_policy},
    {name: 'iam-user-no-policies-check', kind: 'User', fails: direct_policies > 0},
    {name: 'access-keys-rotated', kind: 'AccessKey', fails: active AND created_at < $as_of - to_hours(24 * 90)}
]) AS t(r)
WHERE r.kind = resource_type AND captured_at <= $as_of
