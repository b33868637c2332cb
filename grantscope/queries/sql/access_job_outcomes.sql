-- One outcome per principal, decided by its first page.
WITH pages AS (SELECT DISTINCT *, coalesce(job_error.message, 'Unknown error') AS message FROM access_reports)
SELECT account_id, entity_arn, job_id,
       CASE WHEN failed_stage = 'submit' THEN message
            WHEN failed_stage = 'fetch' THEN 'Failed to get report: ' || message
            WHEN job_status = 'COMPLETED' THEN NULL
            WHEN job_status = 'FAILED' THEN 'Report generation failed: ' || message
            ELSE 'Report generation timed out after 30 attempts' END AS error,
       count(*) OVER principal AS page_count,
       if(error IS NULL, coalesce(sum(len(services_last_accessed)) OVER principal, 0), 0)::BIGINT AS service_count
FROM pages
WINDOW principal AS (PARTITION BY account_id, entity_arn)
QUALIFY page_no = min(page_no) OVER principal
