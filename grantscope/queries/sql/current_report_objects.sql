-- The latest version of each object, with its parsed text.
SELECT *, try_cast(object_text AS JSON) AS doc FROM report_objects
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY created_at DESC, version_id DESC) = 1
