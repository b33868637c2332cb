-- Stored and newly delivered events per account and day.
WITH merged AS (
    SELECT DISTINCT event_id, account_id, event_time, true AS stored FROM activity_log
    UNION ALL
    SELECT event_id, account_id, event_time, false FROM ingest_activity_files ANTI JOIN activity_log USING (event_id)
)
SELECT account_id, timezone('UTC', event_time)::DATE AS event_date, count(*) FILTER (stored) AS stored_events,
       count(*) FILTER (NOT stored) AS inserted_events, count(*) AS total_events, max(event_time) AS last_event_time
FROM merged GROUP BY ALL
