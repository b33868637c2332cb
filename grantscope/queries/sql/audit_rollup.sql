-- Totals by environment and entity type, with subtotals.
SELECT ['environment_type', 'environment', 'type', 'total'][grouping(p.environment, p.entity_type) + 1]
           AS rollup_level,
       coalesce(p.environment, 'ALL') AS environment, coalesce(p.entity_type, 'ALL') AS entity_type,
       count(DISTINCT account_id) AS account_count, count(DISTINCT (account_id, entity_arn)) AS principal_count,
       count(status) AS granted, count(*) FILTER (status <> 'USED') AS unused_permissions,
       count(DISTINCT (account_id, entity_arn)) FILTER (status <> 'USED') AS principals_with_unused,
       count(DISTINCT service_namespace) FILTER (status <> 'USED') AS distinct_unused_services
FROM audited_principals p LEFT JOIN classified_access USING (account_id, entity_arn)
GROUP BY CUBE (p.environment, p.entity_type) HAVING count(*) > 0
