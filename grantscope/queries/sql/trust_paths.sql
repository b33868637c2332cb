-- The least number of links, at least one, from an identity to a role; rings lead back to their start.
WITH RECURSIVE paths(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM entity_links
    UNION ALL
    SELECT DISTINCT p.src, l.dst, p.hops + 1 FROM paths p JOIN entity_links l ON l.src = p.dst
    WHERE NOT EXISTS (FROM recurring.paths known WHERE known.src = p.src AND known.dst = l.dst)
)
SELECT * FROM paths
