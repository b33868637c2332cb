-- The first valid delivery of each event in a file that has its listed hash.
SELECT * EXCLUDE (n) FROM delivered_event_copies SEMI JOIN verified_files USING (file_path)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at, file_path, n) = 1
