-- Roles that reach themselves, with the roles that they reach and are reached by.
SELECT there.src AS role_arn, min(there.dst) AS ring_id, count(*) AS ring_size
FROM trust_paths there JOIN trust_paths back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src
