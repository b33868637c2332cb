-- Calls recorded by one account and made from another.
SELECT account_id, caller_account, caller_account IN (SELECT account_id FROM accounts) AS caller_registered,
       count(*) AS calls, count(*) FILTER (error_code = 'AccessDenied') AS denied_calls,
       count(DISTINCT entity_arn) AS callers, count(DISTINCT resource_arn) AS resources,
       min(event_time) AS first_call, max(event_time) AS last_call
FROM (SELECT DISTINCT *, split_part(entity_arn, ':', 5) AS caller_account FROM activity_log)
WHERE regexp_full_match(caller_account, '\d{12}') AND caller_account <> account_id
GROUP BY account_id, caller_account
