-- The first usable listing entry of each principal.
SELECT *, entity_type = 'Role' AND coalesce(starts_with(entity_path, '/aws-service-role/'), false) AS service_linked
FROM listing_entries
WHERE entity_arn IS NOT NULL AND entity_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, entity_arn ORDER BY entity_type, list_pos) = 1
