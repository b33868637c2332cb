-- The defects in each account's exports.
WITH pages AS (
    SELECT account_id, to_json(t) AS page FROM role_pages t
    UNION ALL SELECT account_id, to_json(t) FROM user_pages t
    UNION ALL SELECT account_id, to_json(t) FROM access_reports t
), entries AS (
    SELECT DISTINCT *, entity_arn IS NULL OR entity_name IS NULL AS rejected FROM listing_entries
), missing AS (
    SELECT * FROM principal_inventory ANTI JOIN access_reports USING (account_id, entity_arn) WHERE NOT service_linked
), orphans AS (
    SELECT * FROM access_job_outcomes ANTI JOIN principal_inventory USING (account_id, entity_arn)
)
SELECT id AS account_id, id IN (SELECT account_id FROM accounts) AS registered,
       (SELECT count(*) - count(DISTINCT page) FROM pages WHERE account_id = id) AS repeated_pages,
       (SELECT count(*) FROM entries WHERE account_id = id AND rejected) AS rejected_entries,
       (SELECT count(*) - count(DISTINCT entity_arn) FROM entries WHERE account_id = id AND NOT rejected)
           AS relisted_entries,
       (SELECT count(*) FROM missing WHERE account_id = id) AS missing_responses,
       (SELECT count(*) FROM orphans WHERE account_id = id) AS orphan_responses,
       (SELECT count(error) FROM access_job_outcomes WHERE account_id = id) AS failed_jobs
FROM (SELECT account_id AS id FROM accounts UNION SELECT account_id FROM pages)
