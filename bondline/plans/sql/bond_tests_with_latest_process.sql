-- Each bond test with the latest earlier-or-same-bucket process mean of each measure and its bucket.
WITH cat AS ({catalogue_dimension}),
means AS (
  SELECT m.site, m.bucket, c.name, m.avg_value FROM ({tag_bucket_means}) m
  JOIN cat c ON c.source = 'process' AND c.line = m.pl_desc AND c.tag_id = m.var_id
  WHERE m.pl_desc = 'CV1' AND m.avg_value IS NOT NULL
), t AS ({bond_test_targets})
SELECT t.site, t.bucket, t.protocol, t.target,
  (SELECT arg_max(avg_value, bucket) FROM means m WHERE m.site = t.site AND m.name = 'Glue Flow' AND m.bucket <= t.bucket) AS glue_flow,
  (SELECT max(bucket) FROM means m WHERE m.site = t.site AND m.name = 'Glue Flow' AND m.bucket <= t.bucket) AS glue_flow_from,
  (SELECT arg_max(avg_value, bucket) FROM means m WHERE m.site = t.site AND m.name = 'Glue Temp' AND m.bucket <= t.bucket) AS glue_temp,
  (SELECT max(bucket) FROM means m WHERE m.site = t.site AND m.name = 'Glue Temp' AND m.bucket <= t.bucket) AS glue_temp_from,
  (SELECT arg_max(avg_value, bucket) FROM means m WHERE m.site = t.site AND m.name = 'Line Speed' AND m.bucket <= t.bucket) AS line_speed,
  (SELECT max(bucket) FROM means m WHERE m.site = t.site AND m.name = 'Line Speed' AND m.bucket <= t.bucket) AS line_speed_from
FROM t
