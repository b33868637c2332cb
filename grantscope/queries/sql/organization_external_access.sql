-- What the public and unregistered accounts can reach.
SELECT account_id, resource_arn, if(is_public, '*', principal_account) AS outsider,
       count(DISTINCT (policy_id, statement_no)) AS statement_count,
       list_sort(list_distinct(flatten(list([lower(a) FOR a IN actions])))) AS actions,
       bool_and(has_condition) AS always_conditional
FROM external_access_scan WHERE is_public OR principal_account NOT IN (SELECT account_id FROM accounts)
GROUP BY account_id, resource_arn, outsider
