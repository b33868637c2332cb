-- Findings after the same-account archive rule.
SELECT *, if(NOT is_public AND principal_type = 'AWS' AND contains(principal, account_id), 'ARCHIVED', 'ACTIVE')
              AS status
FROM external_access_findings
