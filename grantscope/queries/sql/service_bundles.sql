-- Sets of two to four services used together by at least 1% of principals, and by three.
WITH RECURSIVE used AS (
    SELECT DISTINCT account_id, entity_arn, service_namespace FROM classified_access
    WHERE status = 'USED' AND service_namespace <> 'unknown'
), subsets AS (
    SELECT account_id, entity_arn, [service_namespace] AS items FROM used
    UNION ALL
    SELECT account_id, entity_arn, list_append(items, service_namespace)
    FROM subsets JOIN used USING (account_id, entity_arn) WHERE len(items) < 4 AND service_namespace > items[-1]
), counted AS (
    SELECT items, count(*) AS n, (SELECT count(DISTINCT (account_id, entity_arn)) FROM used) AS baskets
    FROM subsets WHERE len(items) > 1 GROUP BY items
)
SELECT array_to_string(items, ',') AS bundle, len(items)::INT AS bundle_size, n AS principal_count,
       n / baskets AS support
FROM counted WHERE n >= 3 AND 100 * n >= baskets
