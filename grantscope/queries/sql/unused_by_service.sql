-- Grants of each service by status.
SELECT service_namespace, count(*) AS granted, count(*) FILTER (status = 'USED') AS used,
       count(*) FILTER (status = 'UNUSED') AS unused, count(*) FILTER (status = 'NEVER_ACCESSED') AS never_accessed,
       (unused + never_accessed) / count(*) AS unused_share,
       count(DISTINCT account_id) FILTER (status <> 'USED') AS affected_accounts,
       max(last_authenticated) AS last_authenticated
FROM classified_access GROUP BY service_namespace
