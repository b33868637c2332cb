-- Each audited principal's services counted by status.
SELECT account_id, entity_arn, entity_name, entity_type, list_pos, error, len(used_services) AS used_count,
       len(unused_services) AS unused_count, len(never_accessed_services) AS never_accessed_count,
       unused_count + never_accessed_count AS unused_permissions, unused_permissions > 0 AS has_unused
FROM entity_audit_details
