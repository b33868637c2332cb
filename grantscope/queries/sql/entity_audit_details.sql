-- One record per audited principal with its three ordered service lists.
WITH services AS (
    SELECT *, struct_pack(service_name, service_namespace, total_authenticated_entities, last_accessed,
                          days_since_access, status) AS service
    FROM classified_access
), lists AS (
    SELECT account_id, entity_arn, count(*) AS granted,
           list(service ORDER BY service_pos) FILTER (status = 'UNUSED') AS unused,
           list(service ORDER BY service_pos) FILTER (status = 'USED') AS used,
           list(service ORDER BY service_pos) FILTER (status = 'NEVER_ACCESSED') AS never
    FROM services GROUP BY ALL
)
SELECT account_id, entity_arn, entity_name, entity_type, list_pos,
       strftime(timezone('UTC', $as_of), '%Y-%m-%dT%H:%M:%S+00:00') AS analysis_timestamp, threshold_days,
       coalesce(granted, 0) AS total_services_granted, coalesce(unused, []) AS unused_services,
       coalesce(used, []) AS used_services, coalesce(never, []) AS never_accessed_services, error
FROM audited_principals
LEFT JOIN access_job_outcomes USING (account_id, entity_arn)
LEFT JOIN lists USING (account_id, entity_arn)
