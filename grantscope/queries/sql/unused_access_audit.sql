-- The outcome of the whole audit per account.
WITH ranked AS (
    SELECT account_id,
           list(struct_pack(entity_name, entity_type, unused_count, never_accessed_count) ORDER BY entity_rank)
               AS entities
    FROM top_unused_entities GROUP BY account_id
)
SELECT account_id, account_name, s.* EXCLUDE (account_id, never_accessed_permissions),
       coalesce(entities, []) AS top_entities, recommendation, report_location
FROM accounts
JOIN audit_summary s USING (account_id)
JOIN recommendation_text USING (account_id)
JOIN report_paths USING (account_id)
LEFT JOIN ranked USING (account_id)
