-- ROC points and area per split for the score -storage_minutes against the label.
WITH f AS (SELECT split, label, -storage_minutes AS score FROM ({bond_features_per_test})),
tot AS (SELECT split, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM f GROUP BY split),
thr AS (SELECT DISTINCT split, score AS threshold FROM f),
pts AS (
  SELECT t.split, t.threshold,
    (SELECT count(*) FROM f WHERE f.split = t.split AND f.label = 0 AND f.score >= t.threshold) AS fp,
    (SELECT count(*) FROM f WHERE f.split = t.split AND f.label = 1 AND f.score >= t.threshold) AS tp
  FROM thr t
  UNION ALL SELECT split, NULL, 0, 0 FROM tot
), auc AS (
  SELECT a.split,
    (SELECT sum(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0 END)
     FROM f x JOIN f y ON x.split = y.split AND x.label = 1 AND y.label = 0 WHERE x.split = a.split) AS u
  FROM tot a
)
SELECT pts.split, pts.threshold,
  CASE WHEN tot.p > 0 AND tot.n > 0 THEN pts.fp / tot.n END AS fpr,
  CASE WHEN tot.p > 0 AND tot.n > 0 THEN pts.tp / tot.p END AS tpr,
  CASE WHEN tot.p > 0 AND tot.n > 0 THEN auc.u / (tot.p * tot.n) END AS auc
FROM pts JOIN tot ON tot.split = pts.split JOIN auc ON auc.split = pts.split
