-- The closing advice of each account's summary.
SELECT account_id,
       format('Found {} unused service permissions across {} roles and {} users. ', total_unused_service_permissions,
              roles_with_unused_permissions, users_with_unused_permissions)
       || 'Consider reviewing and removing these permissions to follow the principle of least privilege.'
           AS recommendation
FROM audit_summary
