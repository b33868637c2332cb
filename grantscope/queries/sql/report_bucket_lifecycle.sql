-- The lifecycle state of every existing version.
SELECT v.* EXCLUDE (created_at, expired), tier IS NOT NULL AS is_current,
       coalesce(tier, if(expired, 'NONCURRENT_EXPIRED', 'NONCURRENT')) AS lifecycle_state
FROM noncurrent_version_expiry v LEFT JOIN report_retention USING (version_id)
