-- The ten principals of each account with the most unused permissions.
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY unused_permissions DESC, entity_type, list_pos)::INT
           AS entity_rank,
       entity_arn, entity_name, entity_type, unused_count, never_accessed_count
FROM entity_unused_counts WHERE has_unused
QUALIFY entity_rank <= 10
