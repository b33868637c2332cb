-- Whether a password policy exists, and which strict requirements it misses.
WITH checked AS (
    SELECT account_id, has_password_policy, doc -> '$.password_policy' AS p,
           CASE WHEN doc IS NULL THEN [] WHEN NOT has_password_policy THEN ['password_policy'] ELSE [name FOR name IN [
               if(json_type(p, 'minimum_length') LIKE '%BIGINT' AND try_cast(p ->> 'minimum_length' AS BIGINT) >= 14,
                  NULL, 'minimum_length'),
               if((p -> 'require_symbols')::VARCHAR = 'true', NULL, 'require_symbols'),
               if((p -> 'require_numbers')::VARCHAR = 'true', NULL, 'require_numbers'),
               if(json_type(p, 'max_age_days') LIKE '%BIGINT' AND try_cast(p ->> 'max_age_days' AS BIGINT) <= 90,
                  NULL, 'max_age_days')] IF name IS NOT NULL] END AS failed_checks
    FROM account_security
)
SELECT account_id,
       CASE has_password_policy WHEN true THEN 'COMPLIANT' WHEN false THEN 'NON_COMPLIANT'
            ELSE 'INSUFFICIENT_DATA' END AS compliance,
       if(len(failed_checks) > 0, 'NON_COMPLIANT', compliance) AS strict_compliance, failed_checks
FROM checked
