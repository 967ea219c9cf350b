-- Every grid bucket of every site with the converting line's unfilled glue flow, glue temperature and line speed means.
WITH cat AS ({catalogue_dimension}),
m AS (
  SELECT b.site, b.bucket, c.name, b.avg_value FROM ({tag_bucket_means}) b
  JOIN cat c ON c.source = 'process' AND c.line = b.pl_desc AND c.tag_id = b.var_id WHERE b.pl_desc = 'CV1'
)
SELECT g.site, g.bucket,
  max(m.avg_value) FILTER (WHERE m.name = 'Glue Flow') AS glue_flow,
  max(m.avg_value) FILTER (WHERE m.name = 'Glue Temp') AS glue_temp,
  max(m.avg_value) FILTER (WHERE m.name = 'Line Speed') AS line_speed
FROM ({grid_buckets_per_site}) g LEFT JOIN m ON m.site = g.site AND m.bucket = g.bucket
GROUP BY g.site, g.bucket
