-- Successful calls of audited principals to services that nothing grants them.
SELECT account_id, entity_arn, service_namespace, count(DISTINCT event_id) AS calls, min(event_time) AS first_call,
       max(event_time) AS last_call,
       [account_id, entity_arn] IN (SELECT [account_id, owner_arn] FROM policy_statements
                                    WHERE policy_kind = 'identity' AND unsupported) AS has_unsupported_policy
FROM activity_log
SEMI JOIN audited_principals USING (account_id, entity_arn)
ANTI JOIN service_last_accessed USING (account_id, entity_arn, service_namespace)
ANTI JOIN group_inherited_services USING (account_id, entity_arn, service_namespace)
WHERE error_code IS NULL AND event_time <= $as_of
GROUP BY account_id, entity_arn, service_namespace
