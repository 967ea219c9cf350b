-- Development feature rows by (bucket, site): the last ceil(n / 10) positions are the test set.
WITH d AS (
  SELECT site, bucket, row_number() OVER (ORDER BY bucket, site) - 1 AS position, count(*) OVER () AS n
  FROM ({bond_features_per_test}) WHERE split = 'development'
)
SELECT site, bucket, position, CASE WHEN position >= n - ceil(n * 0.1) THEN 'test' ELSE 'train' END AS set_name FROM d
