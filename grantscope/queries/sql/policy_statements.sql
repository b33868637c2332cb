-- One row per statement of each readable policy.
WITH documents AS (
    SELECT *, try_cast(policy_text AS JSON) -> '$.Statement' AS body,
           if(json_type(body) = 'ARRAY', body -> '$[*]', [body]) AS statements
    FROM policies
), statements AS (
    SELECT *, json_keys(s, '$.Principal') AS principal_types
    FROM documents, unnest(statements) WITH ORDINALITY AS t(s, n)
    WHERE list_bool_and([json_type(x) = 'OBJECT' FOR x IN statements])
)
SELECT policy_id, (n - 1)::INT AS statement_no, account_id, owner_arn, policy_kind,
       if(json_type(s, '$.Sid') = 'VARCHAR', s ->> '$.Sid', NULL) AS sid,
       if(json_type(s, '$.Effect') = 'VARCHAR', s ->> '$.Effect', NULL) AS effect,
       if((s ->> '$.Principal') = '*', [{principal_type: 'AWS', principal: '*'}],
          coalesce(list_sort(list_distinct(flatten([
              [{principal_type: k, principal: x ->> '$'}
               FOR x IN list_append(s -> '$.Principal' -> k -> '$[*]', s -> '$.Principal' -> k)
               IF json_type(x) = 'VARCHAR']
              FOR k IN principal_types]))), [])) AS principals,
       [x ->> '$' FOR x IN list_append(s -> '$.Action[*]', s -> '$.Action') IF json_type(x) = 'VARCHAR'] AS actions,
       [x ->> '$' FOR x IN list_append(s -> '$.Resource[*]', s -> '$.Resource') IF json_type(x) = 'VARCHAR']
           AS resources,
       coalesce(len(json_keys(s, '$.Condition')) > 0, false) AS has_condition,
       if(has_condition, s ->> '$.Condition', NULL) AS condition_json,
       NOT list_has_all(['Sid', 'Effect', 'Principal', 'Action', 'Resource', 'Condition'], json_keys(s)) AS unsupported
FROM statements
