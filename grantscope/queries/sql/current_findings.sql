-- The latest version of each exported finding.
SELECT * FROM analyzer_findings QUALIFY row_number() OVER (PARTITION BY finding_id ORDER BY updated_at DESC) = 1
