-- The users alone.
SELECT * FROM principal_inventory WHERE entity_type = 'User'
