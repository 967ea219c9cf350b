-- Quartile bins of the five model features over training rows: edges, frequency, mean and spread.
WITH s AS ({development_split}),
f AS (SELECT * FROM ({bond_features_per_test})),
t AS (SELECT f.* FROM f JOIN s ON s.site = f.site AND s.bucket = f.bucket WHERE s.set_name = 'train'),
long AS (
  SELECT 'storage_minutes' AS feature, storage_minutes AS value FROM t
  UNION ALL SELECT 'pct_unrefined', pct_unrefined FROM t
  UNION ALL SELECT 'viscosity', viscosity FROM t
  UNION ALL SELECT 'average_emboss', average_emboss FROM t
  UNION ALL SELECT 'minutes_since_clean', minutes_since_clean FROM t
), q AS (
  SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY feature
), b AS (
  SELECT l.feature, l.value, q.q1, q.q2, q.q3,
         CAST((q.q1 < l.value) AS INTEGER) + CAST((q.q2 < l.value) AS INTEGER) + CAST((q.q3 < l.value) AS INTEGER) AS bin
  FROM long l JOIN q ON q.feature = l.feature
)
SELECT feature, bin,
  any_value(CASE bin WHEN 1 THEN q1 WHEN 2 THEN q2 WHEN 3 THEN q3 END) AS lower,
  any_value(CASE bin WHEN 0 THEN q1 WHEN 1 THEN q2 WHEN 2 THEN q3 END) AS upper,
  count(*) / (SELECT count(*) FROM t) AS frequency, avg(value) AS mean, stddev_pop(value) AS stddev
FROM b GROUP BY feature, bin
