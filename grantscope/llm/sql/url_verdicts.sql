WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id, url, false AS on_list FROM pages
    UNION ALL
    SELECT NULL, url, true FROM blocklist
), parts AS (
    SELECT page_id, on_list,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://[^?#]*(?:\?([^#]*))?', 1) AS query
    FROM urls
), canonical AS (
    SELECT *, CASE WHEN host <> '' THEN {
        'host': regexp_replace(regexp_replace(host, '^(.*@)?(www\.)?', ''), '\.?(:80|:443)?$', ''),
        'path': rtrim(regexp_replace(path, '/+', '/', 'g'), '/'),
        'query': list_sort([p FOR p IN string_split(query, '&')
            IF p <> '' AND NOT regexp_matches(p, '(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)')])
    } END AS page
    FROM parts
), judged AS (
    SELECT page_id, host, path,
        EXISTS (SELECT 1 FROM canonical AS l WHERE l.on_list AND l.page = c.page) AS listed,
        (SELECT arg_max(r, length(r.host || r.path)) FROM rules AS r
         WHERE ends_with('.' || c.host, '.' || r.host) AND starts_with(c.path, r.path)) AS fitting
    FROM canonical AS c
    WHERE NOT on_list
)
SELECT page_id, host, path, fitting.host || fitting.path AS rule,
    coalesce(fitting.verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM judged
