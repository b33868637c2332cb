-- Each manifest entry against the one that it names as its predecessor.
WITH entries AS (SELECT DISTINCT * FROM log_manifest)
SELECT e.file_path, e.previous_path,
       CASE WHEN e.previous_path IS NULL THEN 'START' WHEN p.file_path IS NULL THEN 'PREDECESSOR_MISSING'
            WHEN lower(e.previous_sha256) = lower(p.sha256) THEN 'INTACT' ELSE 'HASH_MISMATCH' END AS link_state,
       (SELECT count(*) FROM entries s WHERE s.previous_path = e.file_path) AS successors
FROM entries e LEFT JOIN entries p ON p.file_path = e.previous_path
