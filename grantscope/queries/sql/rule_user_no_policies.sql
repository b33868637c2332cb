-- Listed users and their directly attached policies.
SELECT p.account_id, entity_arn, direct_policies,
       CASE WHEN direct_policies > 0 THEN 'NON_COMPLIANT' WHEN direct_policies = 0 THEN 'COMPLIANT'
            ELSE 'INSUFFICIENT_DATA' END AS compliance
FROM audited_principals p
LEFT JOIN current_settings c ON c.account_id = p.account_id AND resource_id = entity_arn AND resource_type = 'User'
WHERE entity_type = 'User'
