-- Mean absolute contribution per feature of the linear stand-in attributions over development rows, ranked.
WITH d AS (SELECT * FROM ({bond_features_per_test}) WHERE split = 'development'),
m AS (SELECT avg(storage_minutes) AS s, avg(pct_unrefined) AS p, avg(viscosity) AS v, avg(average_emboss) AS e,
             avg(minutes_since_clean) AS c FROM d),
a AS (
  SELECT 'storage_minutes' AS feature, avg(abs(-0.0005 * (storage_minutes - m.s))) AS mean_abs FROM d, m
  UNION ALL SELECT 'pct_unrefined', avg(abs(0.02 * (pct_unrefined - m.p))) FROM d, m
  UNION ALL SELECT 'viscosity', avg(abs(0.8 * (viscosity - m.v))) FROM d, m
  UNION ALL SELECT 'average_emboss', avg(abs(0.05 * (average_emboss - m.e))) FROM d, m
  UNION ALL SELECT 'minutes_since_clean', avg(abs(-0.001 * (minutes_since_clean - m.c))) FROM d, m
)
SELECT feature, mean_abs, CAST(row_number() OVER (ORDER BY mean_abs DESC, feature) AS INTEGER) AS rank FROM a
