-- More than seven days between an account's consecutive instants of interest.
WITH instants AS (
    SELECT account_id, moment, bool_or(recorded) AS recorded
    FROM (SELECT account_id, event_time AS moment, true AS recorded
          FROM activity_log JOIN account_settings USING (account_id) WHERE event_time BETWEEN cutoff AND $as_of
          UNION ALL
          SELECT account_id, unnest([cutoff, $as_of]), false FROM account_settings)
    GROUP BY ALL
)
SELECT account_id, lag(moment) OVER (PARTITION BY account_id ORDER BY moment) AS silent_from, moment AS silent_until,
       (epoch_us(moment) - epoch_us(silent_from)) // 3600000000 AS silent_hours,
       moment = $as_of AND NOT recorded AS still_silent
FROM instants QUALIFY epoch_us(moment) - epoch_us(silent_from) > 7 * $day
