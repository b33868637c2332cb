-- Every service in the last-accessed responses, with defaults filled in.
SELECT account_id, entity_arn,
       (row_number() OVER (PARTITION BY account_id, entity_arn ORDER BY page_no, n) - 1)::INT AS service_pos,
       coalesce(s.service_name, 'Unknown') AS service_name,
       coalesce(s.service_namespace, 'unknown') AS service_namespace, s.last_authenticated,
       coalesce(s.total_authenticated_entities, 0) AS total_authenticated_entities
FROM (SELECT DISTINCT * FROM access_reports), unnest(services_last_accessed) WITH ORDINALITY AS t(s, n)
