-- Settled principals with permissions, none of them used.
SELECT account_id, entity_arn, entity_name, entity_type, count(*) AS total_services_granted,
       max(c.last_authenticated) AS last_authenticated,
       floor((epoch_us($as_of) - epoch_us(max(c.last_authenticated))) / $day)::BIGINT AS idle_days
FROM audited_principals JOIN classified_access c USING (account_id, entity_arn, entity_type)
WHERE create_date IS NULL OR create_date < cutoff
GROUP BY ALL HAVING NOT bool_or(status = 'USED')
