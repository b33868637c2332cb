-- The prefix trie of the table turns, for all ids of the table conversations. A node is a list of turn numbers.
WITH spoken AS (
    SELECT *, dense_rank() OVER (ORDER BY role, text) AS turn_id
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns)
), sequences AS (
    SELECT conv_id,
        coalesce(list(turn_id ORDER BY turn NULLS FIRST, turn_id) FILTER (turn_id IS NOT NULL), []) AS turn_ids,
        list(strlen(text) ORDER BY turn NULLS FIRST, turn_id) AS sizes
    FROM (SELECT DISTINCT conv_id FROM conversations) LEFT JOIN spoken USING (conv_id)
    GROUP BY conv_id
), nodes AS (
    SELECT turn_ids[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        (count(*) - 1) * coalesce(any_value(sizes[depth]), 0) AS saved,
        string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turn_ids)) AS ends
    FROM (SELECT *, unnest(range(len(turn_ids) + 1)) AS depth FROM sequences)
    GROUP BY prefix, depth
), children AS (
    SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1
), subtrees AS (
    SELECT prefix[:top] AS prefix, count(*) FILTER (n_children IS NULL) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN children USING (prefix))
    GROUP BY 1
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, coalesce(n_children, 0) AS n_children,
    n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes node
JOIN subtrees USING (prefix)
LEFT JOIN children USING (prefix)
LEFT JOIN nodes parent ON parent.prefix = if(node.depth > 0, node.prefix[:node.depth - 1], NULL)
