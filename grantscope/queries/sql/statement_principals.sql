-- Each principal of each statement, with the account that it names.
SELECT *, CASE WHEN regexp_full_match(principal, '\d{12}') THEN principal
               WHEN regexp_full_match(split_part(principal, ':', 5), '\d{12}') THEN split_part(principal, ':', 5)
          END AS principal_account
FROM (SELECT *, unnest(principals, recursive := true) FROM policy_statements)
