-- The audited principals' granted services, classified by the log.
SELECT s.* EXCLUDE (service_name),
       CASE WHEN last_authenticated IS NULL THEN 'NEVER_ACCESSED'
            WHEN last_authenticated < cutoff THEN 'UNUSED' ELSE 'USED' END AS status
FROM audited_principals JOIN service_last_accessed s USING (account_id, entity_arn)
