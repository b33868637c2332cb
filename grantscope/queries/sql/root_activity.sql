-- Root calls by the multi-factor setting in force at the time.
WITH root_calls AS (
    SELECT e.account_id, event_time, if(deleted, NULL, root_mfa) AS mfa
    FROM activity_log e
    LEFT JOIN item_settings s ON resource_type = 'AccountSecurity' AND s.account_id = e.account_id
        AND resource_id = e.account_id AND captured_at <= event_time
    WHERE ends_with(entity_arn, ':' || e.account_id || ':root')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY captured_at DESC, item_seq DESC) = 1
)
SELECT account_id, count(*) AS calls, count(*) FILTER (NOT mfa) AS calls_mfa_off,
       count(*) FILTER (mfa IS NULL) AS calls_mfa_unknown,
       count(DISTINCT timezone('UTC', event_time)::DATE) AS active_days, max(event_time) AS last_call
FROM root_calls GROUP BY account_id
