-- What revoking idle actions 90 days before the audit time would have refused since.
WITH calls AS (
    SELECT DISTINCT * FROM activity_log WHERE error_code IS NULL AND event_time <= $as_of
), held AS (
    SELECT p.account_id, entity_arn, service_namespace, action_name, $as_of - to_hours(24 * 90) AS back_then,
           cutoff - to_hours(24 * 90) AS idle_before
    FROM audited_principals p JOIN granted_actions g ON p.account_id = g.account_id AND entity_arn = owner_arn
    WHERE create_date IS NULL OR create_date <= back_then
), judged AS (
    SELECT account_id, entity_arn, service_namespace || ':' || action_name AS name,
           count(*) FILTER (event_time BETWEEN idle_before AND back_then AND delivered_at <= back_then) = 0 AS revoked,
           count(*) FILTER (event_time > back_then) AS later, min(event_time) FILTER (event_time > back_then) AS first_at
    FROM held LEFT JOIN calls USING (account_id, entity_arn, service_namespace, action_name)
    GROUP BY ALL
)
SELECT account_id, entity_arn, count(*) AS granted_count, count(*) FILTER (revoked) AS revoked_count,
       coalesce(sum(later) FILTER (revoked), 0)::BIGINT AS refused_calls,
       min(first_at) FILTER (revoked) AS first_refused_at,
       coalesce(list_sort(list(name) FILTER (revoked AND later > 0)), []) AS needed_actions
FROM judged GROUP BY ALL
