-- Each granted service's last use by verified and by suspect files, and the files that its account has lost.
WITH verified AS (
    SELECT file_path FROM validate_log_files v
    ANTI JOIN manifest_chain_breaks c ON c.previous_path = v.file_path AND link_state = 'HASH_MISMATCH'
    WHERE status = 'VALID'
), calls AS (
    SELECT account_id, entity_arn, service_namespace, event_time, true AS trusted FROM activity_log
    UNION ALL
    SELECT account_id, texts['entity_arn'], texts['service_namespace'], try_cast(texts['event_time'] AS TIMESTAMPTZ),
           file_path IN (SELECT file_path FROM verified)
    FROM delivered_records
    WHERE feed = 'CloudTrail' AND json_type(record, 'event_id') LIKE '%BIGINT'
        AND regexp_full_match(texts['event_time'], $iso_time)
        AND texts['event_region'] || texts['action_name'] IS NOT NULL
), uses AS (
    SELECT account_id, entity_arn, service_namespace,
           max(event_time) FILTER (trusted) AS verified_at, max(event_time) FILTER (NOT trusted) AS suspect_at
    FROM calls WHERE event_time <= $as_of GROUP BY ALL
), gaps AS (
    SELECT account_id, count(DISTINCT path) AS lost
    FROM (SELECT unnest([file_path, previous_path]) AS path, listed_at FROM log_manifest)
    JOIN account_settings ON account_id = split_part(path, '/', 2)
    WHERE starts_with(path, 'AWSLogs/' || account_id || '/CloudTrail/') AND listed_at >= cutoff
        AND path NOT IN (SELECT file_path FROM verified)
    GROUP BY ALL
)
SELECT account_id, entity_arn, service_namespace, verified_at, suspect_at, coalesce(lost, 0) AS lost_files,
       CASE WHEN verified_at >= cutoff THEN 'VERIFIED_USE' WHEN suspect_at >= cutoff THEN 'SUSPECT_USE'
            WHEN lost > 0 THEN 'IDLE_WITH_GAPS' ELSE 'IDLE' END AS evidence
FROM log_based_access
JOIN account_settings USING (account_id)
LEFT JOIN uses USING (account_id, entity_arn, service_namespace)
LEFT JOIN gaps USING (account_id)
