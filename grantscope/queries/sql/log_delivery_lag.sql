-- Late calls and the longest delay per account and region.
SELECT account_id, event_region, count(*) FILTER (delivered_at > event_time + to_hours(1)) AS late_calls,
       floor(max(epoch_us(delivered_at) - epoch_us(event_time)) / 60000000)::BIGINT AS longest_lag_minutes,
       max(delivered_at) AS last_delivery
FROM (SELECT DISTINCT * FROM activity_log) GROUP BY ALL
