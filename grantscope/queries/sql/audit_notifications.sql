-- One message per account that wants one.
SELECT account_id, topic_arn, 'IAM Audit Report - ' || account_name AS subject,
       concat_ws(chr(10), subject, '', 'Account ID: ' || account_id, 'Threshold: ' || threshold_days || ' days', '',
                 'Summary:', '- Roles audited: ' || total_roles_audited, '- Users audited: ' || total_users_audited,
                 '- Roles with unused permissions: ' || roles_with_unused_permissions,
                 '- Users with unused permissions: ' || users_with_unused_permissions,
                 '- Total unused service permissions: ' || total_unused_service_permissions, '',
                 'Full report: ' || report_location, '') AS message
FROM account_settings JOIN audit_summary USING (account_id) JOIN report_paths USING (account_id)
WHERE notifications_enabled AND topic_arn <> ''
