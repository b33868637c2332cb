-- Every service of every audited principal whose job succeeded, with its status.
SELECT account_id, entity_arn, service_pos, entity_type, service_name, service_namespace,
       total_authenticated_entities, last_authenticated, last_accessed, days_since_access,
       CASE WHEN last_authenticated IS NULL THEN 'NEVER_ACCESSED'
            WHEN last_authenticated < cutoff THEN 'UNUSED' ELSE 'USED' END AS status
FROM audited_principals
JOIN access_job_outcomes USING (account_id, entity_arn)
JOIN access_age USING (account_id, entity_arn)
WHERE error IS NULL
