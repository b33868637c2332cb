-- The latest summary at each of 52 week ends.
WITH weekly AS (
    SELECT account_id, week_end, generated_at, total_unused_service_permissions AS total_unused
    FROM (SELECT *, $as_of - to_hours(168 * unnest(range(52))) AS week_end FROM archived_summaries)
    WHERE generated_at <= week_end
    QUALIFY row_number() OVER (
        PARTITION BY account_id, week_end ORDER BY generated_at DESC, object_key DESC, bucket_name DESC) = 1
)
SELECT *, generated_at <= week_end - to_hours(168) AS carried_over,
       total_unused - lag(total_unused) OVER (PARTITION BY account_id ORDER BY week_end) AS weekly_change
FROM weekly
