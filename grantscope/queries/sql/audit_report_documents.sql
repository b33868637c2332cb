-- Each account's run metadata and summary document.
SELECT account_id, report_id, environment, generated_at, threshold_days,
       to_json(struct_pack(
           report_metadata := m,
           summary := struct_pack(total_roles_audited, total_users_audited, roles_with_unused_permissions,
                                  users_with_unused_permissions, total_unused_service_permissions,
                                  top_entities_with_unused_permissions := top_entities, recommendation)
       ))::VARCHAR AS summary_json
FROM report_metadata m JOIN unused_access_audit USING (account_id)
