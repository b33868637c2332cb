-- Identity policies with equal sets of effect, action and resource.
WITH plain AS (
    SELECT * FROM policy_statements WHERE policy_kind = 'identity'
    QUALIFY NOT bool_or(unsupported OR has_condition OR effect IS NULL) OVER (PARTITION BY policy_id)
), meanings AS (
    SELECT policy_id, account_id, list_sort(list(DISTINCT [effect, lower(action), resource])) AS meaning
    FROM plain, unnest(actions) AS a(action), unnest(resources) AS r(resource) GROUP BY ALL
)
SELECT policy_id, min(policy_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       count(DISTINCT account_id) OVER alike AS account_count
FROM meanings WINDOW alike AS (PARTITION BY meaning) QUALIFY group_size > 1
