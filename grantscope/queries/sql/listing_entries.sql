-- Every entry of the role and user listings, repeats included.
SELECT account_id, e.arn AS entity_arn, e.role_name AS entity_name, 'Role' AS entity_type,
       e.role_path AS entity_path, e.create_date, page_no * 1048576 + n - 1 AS list_pos
FROM role_pages, unnest(role_list) WITH ORDINALITY AS t(e, n)
UNION ALL
SELECT account_id, e.arn, e.user_name, 'User', e.user_path, e.create_date, page_no * 1048576 + n - 1
FROM user_pages, unnest(user_list) WITH ORDINALITY AS t(e, n)
