-- The first valid delivery of each event.
SELECT * EXCLUDE (n) FROM delivered_event_copies
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at, file_path, n) = 1
