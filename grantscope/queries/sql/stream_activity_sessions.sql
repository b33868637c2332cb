-- Each caller's calls, cut where more than 30 minutes pass.
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY account_id, entity_arn ORDER BY event_time)
                           + to_minutes(30) AS opens
    FROM (SELECT DISTINCT * FROM activity_log WHERE entity_arn IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id, entity_arn ORDER BY event_time) AS session_no
    FROM marked
)
SELECT account_id, entity_arn, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS calls,
       count(error_code) AS failed_calls, count(DISTINCT service_namespace) AS service_count
FROM numbered GROUP BY account_id, entity_arn, session_no
