-- What each account's published files hold; an archived pointer to a later run stays.
-- Of accounts with one bucket and name, only the least publishes.
WITH later AS (
    SELECT bucket_name AS reports_bucket, object_key AS pointer_key, doc ->> 'latest_report' AS kept_report,
           try_cast(doc ->> 'generated_at' AS TIMESTAMPTZ) AS kept_at
    FROM current_report_objects
    WHERE regexp_full_match(doc ->> 'generated_at', $iso_time) AND kept_at > $as_of
), claims AS (
    SELECT *, account_id = min(account_id) OVER (PARTITION BY reports_bucket, account_name) AS publishes
    FROM account_settings
)
SELECT account_id, reports_bucket, report_key, summary_key, pointer_key,
       if(publishes, total_roles_audited, NULL) AS role_count, if(publishes, total_users_audited, NULL) AS user_count,
       if(publishes, total_unused_service_permissions, NULL) AS total_unused,
       if(publishes, if(kept_at IS NULL, report_key, kept_report), NULL) AS pointer_report,
       if(publishes, coalesce(kept_at, $as_of), NULL) AS pointer_generated_at
FROM claims
JOIN audit_summary USING (account_id)
JOIN report_paths USING (account_id)
LEFT JOIN later USING (reports_bucket, pointer_key)
WHERE reports_bucket IS NOT NULL
