-- The four baseline checks on every existing bucket.
WITH guarded AS (
    SELECT [account_id, owner_arn] FROM statement_principals
    WHERE policy_kind = 'resource' AND effect = 'Deny' AND principal = '*'
        AND list_has_any([lower(a) FOR a IN actions], ['*', 's3:*'])
        AND (condition_json ->> '/Bool/aws:SecureTransport') = 'false'
), checks AS (
    SELECT account_id, resource_id AS bucket_arn,
           if(doc IS NULL, NULL, coalesce((doc ->> 'versioning') = 'Enabled', false)) AS versioned,
           if(doc IS NULL, NULL,
              coalesce(json_type(doc, 'sse_algorithm') = 'VARCHAR' AND (doc ->> 'sse_algorithm') <> '', false))
               AS encrypted,
           if(doc IS NULL, NULL, len([flag FOR flag IN ['block_public_acls', 'block_public_policy',
                                                        'ignore_public_acls', 'restrict_public_buckets']
                                      IF (doc -> 'public_access_block' -> flag)::VARCHAR = 'true']) = 4)
               AS public_blocked,
           [account_id, resource_id] IN (FROM guarded) AS tls_only
    FROM current_settings WHERE resource_type = 'Bucket'
)
SELECT *, CASE versioned AND encrypted AND public_blocked AND tls_only
               WHEN true THEN 'COMPLIANT' WHEN false THEN 'NON_COMPLIANT' ELSE 'INSUFFICIENT_DATA' END AS compliance
FROM checks
