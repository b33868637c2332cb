-- The metadata that heads each account's reports.
SELECT 'iam-audit-' || account_name || strftime(timezone('UTC', $as_of), '-%Y-%m-%d_%H-%M-%S') AS report_id,
       account_id, account_name, environment,
       strftime(timezone('UTC', $as_of), '%Y-%m-%dT%H:%M:%S+00:00') AS generated_at, threshold_days,
       'local' AS lambda_request_id
FROM account_settings
