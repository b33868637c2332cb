-- More than eight days between runs or since the last one, or no run at all.
WITH runs AS (
    SELECT DISTINCT account_id, generated_at FROM archived_summaries WHERE generated_at <= $as_of
), stretches AS (
    SELECT account_id, generated_at AS gap_start,
           lead(generated_at) OVER (PARTITION BY account_id ORDER BY generated_at) AS next_run
    FROM accounts LEFT JOIN runs USING (account_id) WHERE reports_bucket <> ''
)
SELECT account_id, coalesce(next_run, $as_of) AS gap_end, gap_start,
       CASE WHEN gap_start IS NULL THEN 'NEVER' WHEN next_run IS NULL THEN 'OVERDUE' ELSE 'SKIPPED' END AS gap_kind,
       (epoch_us(gap_end) - epoch_us(gap_start) - $day) // (7 * $day) AS missed_runs
FROM stretches WHERE gap_start IS NULL OR epoch_us(gap_end) - epoch_us(gap_start) > 8 * $day
