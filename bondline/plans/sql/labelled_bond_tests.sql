-- Unified bond tests labelled good (1) strictly above 11, else bad (0).
SELECT site, bucket, protocol, target, CASE WHEN target > 11 THEN 1 ELSE 0 END AS label FROM ({bond_test_targets})
