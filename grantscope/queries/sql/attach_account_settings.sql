-- The principals of registered accounts with their account's settings.
SELECT account_id, entity_arn, account_name, environment, threshold_days
FROM principal_inventory JOIN account_settings USING (account_id)
