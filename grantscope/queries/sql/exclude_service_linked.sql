-- The principals that are not service-linked.
SELECT * FROM principal_inventory WHERE NOT service_linked
