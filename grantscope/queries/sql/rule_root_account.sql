-- Both rules on the root identity.
SELECT * FROM rule_root_mfa UNION ALL SELECT * FROM rule_root_access_key
