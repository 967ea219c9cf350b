-- Per site: bond tests, tests after the start of 2023 and tests at or below the limit of 11.
SELECT site, count(*) AS tests,
       count(*) FILTER (WHERE bucket > TIMESTAMP '2023-01-01 00:00:00') AS tests_after_2023,
       count(*) FILTER (WHERE target <= 11) AS at_or_below_limit
FROM ({bond_test_targets}) GROUP BY site
