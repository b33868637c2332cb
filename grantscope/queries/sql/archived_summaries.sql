-- The metadata and counters of every readable summary.
WITH typed AS (
    SELECT *,
           [if(json_type(x) = 'VARCHAR', x ->> '$', NULL)
            FOR x IN json_extract(doc -> 'report_metadata', ['report_id', 'environment'])] AS texts,
           [if(json_type(x) LIKE '%BIGINT', try_cast(x AS BIGINT), NULL)
            FOR x IN json_extract(doc, ['$.report_metadata.threshold_days', '$.summary.total_roles_audited',
                                        '$.summary.total_users_audited', '$.summary.roles_with_unused_permissions',
                                        '$.summary.users_with_unused_permissions',
                                        '$.summary.total_unused_service_permissions'])] AS numbers
    FROM readable_reports WHERE file = 'summary.json'
)
SELECT bucket_name, object_key, texts[1] AS report_id, account_id, texts[2] AS environment, generated_at,
       try_cast(numbers[1] AS INT) AS threshold_days, numbers[2] AS total_roles_audited,
       numbers[3] AS total_users_audited, numbers[4] AS roles_with_unused_permissions,
       numbers[5] AS users_with_unused_permissions, numbers[6] AS total_unused_service_permissions
FROM typed
