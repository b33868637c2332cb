-- The object keys of each account's run.
SELECT account_id, folder || stamp || '/full-report.json' AS report_key,
       folder || stamp || '/summary.json' AS summary_key, folder || 'latest.json' AS pointer_key,
       's3://' || reports_bucket || '/' || report_key AS report_location
FROM (SELECT *, 'iam-audit-reports/' || account_name || '/' AS folder,
             strftime(timezone('UTC', $as_of), '%Y-%m-%d_%H-%M-%S') AS stamp
      FROM account_settings)
