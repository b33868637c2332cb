-- The tier of each current version.
SELECT * EXCLUDE (superseded_at, expired),
       CASE WHEN age_days >= 365 THEN 'EXPIRED' WHEN age_days >= 180 THEN 'GLACIER'
            WHEN age_days >= 90 THEN 'STANDARD_IA' ELSE 'STANDARD' END AS tier
FROM noncurrent_version_expiry WHERE superseded_at IS NULL
