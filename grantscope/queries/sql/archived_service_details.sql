-- Every service of every principal in the readable full reports.
WITH entities AS (
    SELECT * EXCLUDE (doc), 'Role' AS entity_type, unnest(doc -> '$.role_details[*]') AS entity FROM readable_reports
    UNION ALL
    SELECT * EXCLUDE (doc), 'User', unnest(doc -> '$.user_details[*]') FROM readable_reports
), services AS (
    SELECT *, 'UNUSED' AS status, unnest(entity -> '$.unused_services[*]') AS s FROM entities
    UNION ALL SELECT *, 'USED', unnest(entity -> '$.used_services[*]') FROM entities
    UNION ALL SELECT *, 'NEVER_ACCESSED', unnest(entity -> '$.never_accessed_services[*]') FROM entities
)
SELECT bucket_name, object_key, account_id, generated_at,
       if(json_type(entity, 'entity_arn') = 'VARCHAR', entity ->> 'entity_arn', NULL) AS entity_arn, entity_type,
       if(json_type(s, 'service_namespace') = 'VARCHAR', s ->> 'service_namespace', NULL) AS service_namespace, status,
       if(regexp_full_match(s ->> 'last_accessed', $iso_time), try_cast(s ->> 'last_accessed' AS TIMESTAMPTZ), NULL)
           AS last_accessed,
       if(json_type(s, 'days_since_access') LIKE '%BIGINT', try_cast(s ->> 'days_since_access' AS BIGINT), NULL)
           AS days_since_access
FROM services WHERE file = 'full-report.json'
