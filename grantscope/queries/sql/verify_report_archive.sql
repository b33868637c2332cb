-- Each readable full report recounted, against the summary of the same run.
WITH sections AS (
    SELECT *, [[coalesce(json_array_length(e, 'unused_services'), 0)::BIGINT
                + coalesce(json_array_length(e, 'never_accessed_services'), 0)::BIGINT FOR e IN entities]
               FOR entities IN [doc -> '$.role_details[*]', doc -> '$.user_details[*]']] AS unused
    FROM readable_reports WHERE file = 'full-report.json'
), recounted AS (
    SELECT bucket_name, object_key, account_id, generated_at,
           len(unused[1]) AS total_roles_audited, len(unused[2]) AS total_users_audited,
           len([n FOR n IN unused[1] IF n > 0]) AS roles_with_unused_permissions,
           len([n FOR n IN unused[2] IF n > 0]) AS users_with_unused_permissions,
           coalesce(list_sum(flatten(unused)), 0)::BIGINT AS total_unused_service_permissions
    FROM sections
)
SELECT r.*,
       list_sort([name FOR name IN json_keys(to_json(r))[3:]
                  IF s.object_key IS NOT NULL AND (to_json(r) ->> name) IS DISTINCT FROM (to_json(s) ->> name)])
           AS differing_fields,
       CASE WHEN s.object_key IS NULL THEN 'NO_SUMMARY' WHEN len(differing_fields) > 0 THEN 'MISMATCH'
            ELSE 'CONSISTENT' END AS verdict
FROM recounted r
LEFT JOIN archived_summaries s
    ON s.bucket_name = r.bucket_name AND s.object_key = regexp_replace(r.object_key, '[^/]+$', 'summary.json')
