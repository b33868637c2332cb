-- Distinct pairs of an identity and a role that it may assume.
SELECT DISTINCT source AS src, role_arn AS dst FROM role_trust_edges WHERE source_kind = 'ENTITY'
