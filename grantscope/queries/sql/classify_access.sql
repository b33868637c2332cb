-- Reported services classified under the default threshold.
SELECT *, CASE WHEN last_authenticated IS NULL THEN 'NEVER_ACCESSED'
               WHEN last_authenticated < $as_of - to_hours(24 * 90) THEN 'UNUSED' ELSE 'USED' END AS status
FROM reported_services
