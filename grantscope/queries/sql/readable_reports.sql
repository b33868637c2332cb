-- Current run files whose metadata has an account id and a generation time.
SELECT bucket_name, object_key, split_part(object_key, '/', 4) AS file, doc,
       doc ->> '$.report_metadata.account_id' AS account_id,
       try_cast(doc ->> '$.report_metadata.generated_at' AS TIMESTAMPTZ) AS generated_at
FROM current_report_objects
WHERE regexp_full_match(object_key, 'iam-audit-reports/[^/]+/[^/]+/[^/]+')
    AND json_type(doc, '$.report_metadata.account_id') = 'VARCHAR'
    AND regexp_full_match(doc ->> '$.report_metadata.generated_at', $iso_time) AND generated_at IS NOT NULL
