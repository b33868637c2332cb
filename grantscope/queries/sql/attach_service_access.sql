-- Every principal with its error, and with its services if there is none.
SELECT p.account_id, p.entity_arn, o.error, s.* EXCLUDE (account_id, entity_arn)
FROM principal_inventory p
LEFT JOIN access_job_outcomes o USING (account_id, entity_arn)
LEFT JOIN reported_services s ON s.account_id = p.account_id AND s.entity_arn = p.entity_arn AND o.error IS NULL
