-- Exported findings after the two archive rules.
WITH ruled AS (
    SELECT *, CASE WHEN NOT is_public AND principal_type = 'AWS' AND contains(principal, account_id)
                       THEN 'archive-same-account-access'
                   WHEN principal_type = 'Federated' AND has_condition THEN 'archive-guarded-federation'
              END AS rule_name
    FROM current_findings
)
SELECT finding_id, account_id, resource_arn, principal, if(rule_name IS NULL, 'ACTIVE', 'ARCHIVED') AS status, rule_name
FROM ruled
