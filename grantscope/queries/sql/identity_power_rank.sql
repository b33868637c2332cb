-- Twenty steps of PageRank, from each role to those who may assume it.
WITH RECURSIVE links AS (
    SELECT dst AS giver, src AS taker, count(*) OVER (PARTITION BY dst) AS shares FROM entity_links WHERE src <> dst
), nodes AS (
    SELECT giver AS node FROM links UNION SELECT taker FROM links
), ranks(step, node, score) AS (
    SELECT 0, node, 1::DOUBLE FROM nodes
    UNION ALL
    SELECT step + 1, node, 0.15 + 0.85 * (coalesce(received, 0)
        + (SELECT avg(if(node IN (SELECT giver FROM links), 0, score)) FROM ranks))
    FROM ranks
    LEFT JOIN (SELECT taker, sum(score / shares) AS received FROM ranks JOIN links ON giver = node GROUP BY taker)
        ON taker = node
    WHERE step < 20
)
SELECT node AS entity_arn, score, (SELECT count(*) FROM links WHERE taker = node) AS assumable_roles
FROM ranks WHERE step = 20
