-- Registered accounts with defaults, and the time before which a last use counts as unused.
SELECT account_id, account_name, coalesce(environment, 'production') AS environment,
       coalesce(threshold_days, 90) AS threshold_days, nullif(reports_bucket, '') AS reports_bucket,
       notifications_enabled, topic_arn, $as_of - to_hours(24 * coalesce(threshold_days, 90)) AS cutoff
FROM accounts
