-- Per model feature and equal-width bin: rows, mean target and share of bad tests.
WITH f AS ({bond_features_per_test}),
long AS (
  SELECT 'storage_minutes' AS feature, storage_minutes AS x, target, label FROM f
  UNION ALL SELECT 'pct_unrefined', pct_unrefined, target, label FROM f
  UNION ALL SELECT 'viscosity', viscosity, target, label FROM f
  UNION ALL SELECT 'average_emboss', average_emboss, target, label FROM f
  UNION ALL SELECT 'minutes_since_clean', minutes_since_clean, target, label FROM f
), r AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long GROUP BY feature),
b AS (
  SELECT l.*, r.lo, r.hi,
    CAST(CASE WHEN r.hi = r.lo THEN 0 WHEN l.x = r.hi THEN 9 ELSE floor(10 * (l.x - r.lo) / (r.hi - r.lo)) END AS INTEGER) AS bin
  FROM long l JOIN r ON r.feature = l.feature
)
SELECT feature, bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 10 AS bin_lower, count(*) AS rows,
  avg(target) AS mean_target, avg(CASE WHEN label = 0 THEN 1.0 ELSE 0.0 END) AS bad_share
FROM b GROUP BY feature, bin
