-- Every existing version with the time at which it was superseded.
SELECT version_id, bucket_name, object_key, size_bytes, created_at,
       (epoch_us($as_of) - epoch_us(created_at)) // $day AS age_days,
       lead(created_at) OVER (PARTITION BY bucket_name, object_key ORDER BY created_at, version_id) AS superseded_at,
       coalesce(superseded_at <= $as_of - to_hours(24 * 30), false) AS expired
FROM report_objects WHERE created_at <= $as_of
