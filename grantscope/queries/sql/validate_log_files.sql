-- Each path's listed and actual hash.
SELECT file_path, lower(m.sha256) AS expected_sha256, sha256(file_text) AS actual_sha256,
       CASE WHEN expected_sha256 IS NULL THEN 'UNLISTED' WHEN actual_sha256 IS NULL THEN 'MISSING'
            WHEN expected_sha256 = actual_sha256 THEN 'VALID' ELSE 'MODIFIED' END AS status
FROM log_files FULL JOIN (SELECT DISTINCT * FROM log_manifest) m USING (file_path)
