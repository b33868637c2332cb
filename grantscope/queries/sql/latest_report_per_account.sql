-- Each account's newest summary.
SELECT * EXCLUDE (environment, threshold_days), count(*) OVER (PARTITION BY account_id) AS run_count
FROM archived_summaries
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY generated_at DESC, object_key DESC, bucket_name DESC) = 1
