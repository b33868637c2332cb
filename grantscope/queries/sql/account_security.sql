-- Every registered account with its own security item, if it has one.
SELECT * FROM accounts
LEFT JOIN (SELECT * FROM current_settings WHERE resource_type = 'AccountSecurity' AND resource_id = account_id)
    USING (account_id)
