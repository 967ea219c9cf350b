-- The linear stand-in attributions: w_f * (value - mean of f over development rows), base value 0.
WITH d AS (SELECT * FROM ({bond_features_per_test}) WHERE split = 'development'),
m AS (SELECT avg(storage_minutes) AS s, avg(pct_unrefined) AS p, avg(viscosity) AS v, avg(average_emboss) AS e,
             avg(minutes_since_clean) AS c FROM d)
SELECT site, bucket, 'storage_minutes' AS feature, storage_minutes AS value, -0.0005 * (storage_minutes - m.s) AS contribution FROM d, m
UNION ALL SELECT site, bucket, 'pct_unrefined', pct_unrefined, 0.02 * (pct_unrefined - m.p) FROM d, m
UNION ALL SELECT site, bucket, 'viscosity', viscosity, 0.8 * (viscosity - m.v) FROM d, m
UNION ALL SELECT site, bucket, 'average_emboss', average_emboss, 0.05 * (average_emboss - m.e) FROM d, m
UNION ALL SELECT site, bucket, 'minutes_since_clean', minutes_since_clean, -0.001 * (minutes_since_clean - m.c) FROM d, m
