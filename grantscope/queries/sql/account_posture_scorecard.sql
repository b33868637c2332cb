-- One ranked line per account.
WITH lines AS (
    SELECT account_id, account_name, total_unused_service_permissions AS unused_permissions,
           (SELECT count(*) FROM conformance_pack_run r WHERE r.account_id = a.account_id
               AND rule_name <> 'iam-best-practices' AND verdict = 'NON_COMPLIANT') AS failed_rules,
           (SELECT verdict FROM conformance_pack_run r WHERE r.account_id = a.account_id
               AND rule_name = 'iam-best-practices') AS pack_verdict,
           (SELECT count(DISTINCT resource_arn) FROM external_access_scan f WHERE f.account_id = a.account_id
               AND status = 'ACTIVE' AND is_public) AS public_resources,
           (SELECT count(DISTINCT resource_arn) FROM external_access_scan f WHERE f.account_id = a.account_id
               AND status = 'ACTIVE' AND NOT is_public) AS shared_resources,
           (SELECT count(*) FROM validate_log_files WHERE status IN ('MODIFIED', 'MISSING')
               AND starts_with(file_path, 'AWSLogs/' || a.account_id || '/')) AS damaged_log_files
    FROM accounts a JOIN audit_summary USING (account_id)
)
SELECT *, rank() OVER (ORDER BY public_resources DESC, failed_rules DESC, unused_permissions DESC) AS attention_rank
FROM lines
