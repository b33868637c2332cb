-- Every owner's granted services with their last use in the log.
SELECT account_id, entity_arn, service_namespace, service_name,
       (row_number() OVER (PARTITION BY account_id, entity_arn ORDER BY service_namespace) - 1)::INT AS service_pos,
       last_event_time AS last_authenticated, (last_event_time IS NOT NULL)::BIGINT AS total_authenticated_entities
FROM (SELECT *, owner_arn AS entity_arn FROM granted_services)
LEFT JOIN last_activity USING (account_id, entity_arn, service_namespace)
