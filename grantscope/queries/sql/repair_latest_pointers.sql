-- Each folder's newest complete run against its pointer.
WITH runs AS (
    SELECT bucket_name, split_part(object_key, '/', 2) AS folder, split_part(object_key, '/', 3) AS stamp,
           count(DISTINCT object_key) = 2 AS complete
    FROM report_objects
    WHERE regexp_full_match(object_key, 'iam-audit-reports/[^/]+/[^/]+/(summary|full-report)\.json') GROUP BY ALL
), folders AS (
    SELECT bucket_name, folder, 'iam-audit-reports/' || folder || '/latest.json' AS object_key,
           'iam-audit-reports/' || folder || '/' || max(stamp) FILTER (complete) AS newest,
           count(*) FILTER (NOT complete) AS incomplete_runs
    FROM runs GROUP BY bucket_name, folder HAVING bool_or(complete)
)
SELECT bucket_name, folder, newest || '/full-report.json' AS latest_report,
       newest || '/summary.json' AS latest_summary, incomplete_runs,
       if(json_type(doc, 'latest_report') = 'VARCHAR', doc ->> 'latest_report', NULL) AS old_report,
       CASE WHEN version_id IS NULL THEN 'MISSING' WHEN old_report IS NULL THEN 'UNREADABLE'
            WHEN old_report = latest_report THEN 'CURRENT' ELSE 'STALE' END AS pointer_state
FROM folders LEFT JOIN current_report_objects USING (bucket_name, object_key)
