-- Per site and day: tests (one per bucket, old protocol first), mean and minimum target, bad share, protocol.
WITH t AS ({bond_test_targets}),
per_bucket AS (
  SELECT site, bucket, coalesce(max(target) FILTER (WHERE protocol = 'old'), max(target)) AS target,
         CASE WHEN count(*) FILTER (WHERE protocol = 'old') > 0 THEN 'old' ELSE 'new' END AS protocol
  FROM t GROUP BY ALL
)
SELECT site, CAST(bucket AS DATE) AS day, count(*) AS tests, avg(target) AS mean_target, min(target) AS min_target,
       avg(CASE WHEN target <= 11 THEN 1.0 ELSE 0.0 END) AS bad_share,
       CASE WHEN count(DISTINCT protocol) > 1 THEN 'mixed' ELSE min(protocol) END AS protocol
FROM per_bucket GROUP BY ALL
