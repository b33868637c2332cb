-- Each record in the files of registered accounts, with its string fields as a map.
WITH files AS (
    SELECT account_id, file_path, delivered_at, split_part(file_path, '/', 3) AS feed,
           try_cast(file_text AS JSON) AS doc
    FROM log_files JOIN accounts ON account_id = split_part(file_path, '/', 2)
    WHERE file_path LIKE 'AWSLogs/%/%/%'
)
SELECT * EXCLUDE (doc),
       map_from_entries([{k: k, v: record ->> k} FOR k IN json_keys(record) IF json_type(record, k) = 'VARCHAR'])
           AS texts
FROM files, unnest(CASE feed WHEN 'CloudTrail' THEN doc -> '$.Records[*]'
                             WHEN 'Config' THEN doc -> '$.configurationItems[*]' END) WITH ORDINALITY AS t(record, n)
