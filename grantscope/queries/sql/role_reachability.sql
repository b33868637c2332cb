-- Every other role that an identity reaches.
SELECT src AS source_arn, dst AS role_arn, hops FROM trust_paths WHERE src <> dst
