-- Differences between each account's last full report and the present.
WITH baselines AS (
    SELECT account_id, bucket_name, object_key, generated_at AS baseline_at
    FROM archived_service_details SEMI JOIN accounts USING (account_id)
    WHERE generated_at < $as_of
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY generated_at DESC, object_key DESC, bucket_name DESC) = 1
), earlier AS (
    SELECT account_id, entity_arn, service_namespace, max(status) AS old_status
    FROM archived_service_details JOIN baselines USING (account_id, bucket_name, object_key)
    WHERE entity_arn IS NOT NULL AND service_namespace IS NOT NULL GROUP BY ALL
), present AS (
    SELECT account_id, entity_arn, service_namespace, max(status) AS new_status FROM classified_access GROUP BY ALL
)
SELECT account_id, entity_arn, service_namespace, baseline_at, old_status, new_status,
       CASE WHEN old_status IS NULL THEN 'ADDED' WHEN new_status IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
           AS change_kind
FROM (SELECT * FROM earlier FULL JOIN present USING (account_id, entity_arn, service_namespace))
JOIN baselines USING (account_id)
LEFT JOIN access_job_outcomes USING (account_id, entity_arn)
WHERE error IS NULL AND old_status IS DISTINCT FROM new_status
