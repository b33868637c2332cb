-- The files that have the hash listed for them.
SELECT file_path FROM validate_log_files WHERE status = 'VALID'
