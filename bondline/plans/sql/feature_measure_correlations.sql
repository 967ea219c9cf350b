-- Sample Pearson correlation of every ordered pair of feature-table measures.
WITH f AS (SELECT target, target_stddev, storage_minutes, pct_unrefined, viscosity, average_emboss, minutes_since_clean,
                  humidity_exposure, CAST(label AS DOUBLE) AS label FROM ({bond_features_per_test})),
long AS (
  SELECT row_number() OVER () AS rid, * FROM f
), cols AS (SELECT unnest(['target', 'target_stddev', 'storage_minutes', 'pct_unrefined', 'viscosity', 'average_emboss',
                           'minutes_since_clean', 'humidity_exposure', 'label']) AS c),
cells AS (
  UNPIVOT long ON target, target_stddev, storage_minutes, pct_unrefined, viscosity, average_emboss, minutes_since_clean,
                 humidity_exposure, label INTO NAME c VALUE v
), pairs AS (
  SELECT a.c AS col_a, b.c AS col_b, a.v AS x, b.v AS y FROM cells a JOIN cells b ON a.rid = b.rid
)
SELECT ca.c AS col_a, cb.c AS col_b,
  (SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
   FROM pairs p WHERE p.col_a = ca.c AND p.col_b = cb.c) AS corr
FROM cols ca CROSS JOIN cols cb
