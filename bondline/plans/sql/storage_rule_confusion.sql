-- Confusion shares per split of the rule "storage of two days or less is good", borderline tests dropped.
WITH f AS (
  SELECT split, label, CASE WHEN storage_minutes <= 2880 THEN 1 ELSE 0 END AS prediction
  FROM ({bond_features_per_test}) WHERE target < 9 OR target > 13
), cells AS (
  SELECT s.split, c.label, c.prediction FROM (SELECT DISTINCT split FROM f) s
  CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(label, prediction)
), totals AS (
  SELECT split, count(*) FILTER (WHERE label = 0) AS l0, count(*) FILTER (WHERE label = 1) AS l1,
         avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM f GROUP BY split
)
SELECT c.split, c.label, c.prediction, count(f.label) AS count,
  CASE WHEN (CASE WHEN c.label = 0 THEN t.l0 ELSE t.l1 END) > 0
       THEN round_even(count(f.label) / (CASE WHEN c.label = 0 THEN t.l0 ELSE t.l1 END), 2) END AS share,
  t.accuracy
FROM cells c JOIN totals t ON t.split = c.split
LEFT JOIN f ON f.split = c.split AND f.label = c.label AND f.prediction = c.prediction
GROUP BY c.split, c.label, c.prediction, t.l0, t.l1, t.accuracy
