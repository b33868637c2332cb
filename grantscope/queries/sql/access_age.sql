-- Reported services with the text and age of their last access.
SELECT *,
       replace(strftime(timezone('UTC', last_authenticated), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
           AS last_accessed,
       floor((epoch_us($as_of) - epoch_us(last_authenticated)) / $day)::BIGINT AS days_since_access
FROM reported_services
