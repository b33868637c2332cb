-- Distinct events per account, day and service.
SELECT account_id, timezone('UTC', event_time)::DATE AS event_date, service_namespace, count(*) AS calls,
       count(error_code) AS failed_calls, count(*) FILTER (delivered_at > event_time + to_hours(1)) AS late_calls
FROM (SELECT DISTINCT * FROM activity_log) GROUP BY ALL
