-- Each principal's first page beside its error.
SELECT account_id, entity_arn, r.job_id, failed_stage, job_status, job_error.message AS error_message, error
FROM access_reports r JOIN access_job_outcomes USING (account_id, entity_arn)
QUALIFY row_number() OVER (PARTITION BY account_id, entity_arn ORDER BY page_no) = 1
