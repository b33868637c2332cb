-- Each identity statement's patterns with the catalog actions that they match, if any.
WITH patterns AS (
    SELECT *, unnest(actions) AS pattern FROM policy_statements WHERE policy_kind = 'identity'
), known AS (
    SELECT service_namespace, unnest(actions, recursive := true) FROM service_catalog
), spelled AS (
    SELECT DISTINCT pattern, lower(split_part(pattern, ':', 1)) AS namespace,
           replace(replace(regexp_escape(lower(pattern)), '\*', '.*'), '\?', '.') AS expression
    FROM patterns
), matches AS (
    SELECT pattern, known.* FROM spelled JOIN known ON namespace = service_namespace
    WHERE regexp_full_match(lower(service_namespace || ':' || action_name), expression)
    UNION ALL
    SELECT '*', * FROM known WHERE action_name IS NOT NULL
)
SELECT * FROM patterns LEFT JOIN matches USING (pattern)
