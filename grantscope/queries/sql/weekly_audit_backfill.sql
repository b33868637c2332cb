-- The log-based audit at each of the last 26 weekly run times.
WITH runs AS (
    SELECT account_id, threshold_days, $as_of - to_hours(168 * unnest(range(26))) AS run_time FROM account_settings
), uses AS (
    SELECT account_id, run_time, entity_arn, service_namespace, run_time - to_hours(24 * r.threshold_days) AS since,
           max(event_time) FILTER (event_time <= run_time) AS last_use
    FROM runs r
    JOIN log_based_access USING (account_id)
    JOIN principal_inventory USING (account_id, entity_arn)
    LEFT JOIN activity_log USING (account_id, entity_arn, service_namespace)
    WHERE create_date IS NULL OR create_date <= run_time
    GROUP BY ALL
)
SELECT account_id, run_time, count(*) FILTER (last_use >= since) AS used, count(*) FILTER (last_use < since) AS unused,
       count(entity_arn) FILTER (last_use IS NULL) AS never_accessed,
       count(DISTINCT entity_arn) FILTER (last_use IS NULL OR last_use < since) AS principals_with_unused
FROM runs LEFT JOIN uses USING (account_id, run_time) GROUP BY ALL
