-- Distinct configuration items with their parsed text and the typed fields that rules read.
WITH items AS (
    SELECT DISTINCT *,
           if(json_type(try_cast(config_text AS JSON)) = 'OBJECT', try_cast(config_text AS JSON), NULL) AS doc
    FROM config_items
)
SELECT *,
       if(json_type(doc, '$.root_mfa_enabled') = 'BOOLEAN', (doc ->> '$.root_mfa_enabled') = 'true', NULL) AS root_mfa,
       if(json_type(doc, '$.root_access_key_count') LIKE '%BIGINT',
          try_cast(doc ->> '$.root_access_key_count' AS BIGINT), NULL) AS root_keys,
       if(doc IS NULL, NULL, json_type(doc, '$.password_policy') IS NOT DISTINCT FROM 'OBJECT') AS has_password_policy,
       len([a FOR a IN (doc ->> '$.policies[*].attachment') IF a IN ('inline', 'managed')]) AS direct_policies,
       if(json_type(doc, '$.active') = 'BOOLEAN', (doc ->> '$.active') = 'true', NULL) AS active,
       if(json_type(doc, '$.entity_arn') = 'VARCHAR', doc ->> '$.entity_arn', NULL) AS key_owner,
       if(regexp_full_match(doc ->> '$.created_at', $iso_time), try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ), NULL)
           AS created_at
FROM items
