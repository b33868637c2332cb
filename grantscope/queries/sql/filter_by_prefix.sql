-- Test roles and administrative users, by name.
SELECT * FROM principal_inventory WHERE starts_with(entity_name, if(entity_type = 'Role', 'test-', 'admin-'))
