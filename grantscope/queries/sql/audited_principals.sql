-- The principals that a full audit covers.
SELECT p.*, a.environment, a.threshold_days, a.cutoff
FROM principal_inventory p JOIN account_settings a USING (account_id)
WHERE NOT service_linked
