-- Log files by status per account.
SELECT coalesce(nullif(regexp_extract(file_path, '^AWSLogs/(\d{12})/', 1), ''), 'unknown') AS account_id,
       count(*) FILTER (status = 'VALID') AS valid_files, count(*) FILTER (status = 'MODIFIED') AS modified_files,
       count(*) FILTER (status = 'MISSING') AS missing_files, count(*) FILTER (status = 'UNLISTED') AS unlisted_files
FROM validate_log_files GROUP BY ALL
