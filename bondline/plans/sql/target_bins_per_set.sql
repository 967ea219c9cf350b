-- Target counts per set (train, test, validation) over bins 0, 5, ..., 40 with shares and cumulative percent.
WITH f AS ({bond_features_per_test}),
s AS ({development_split}),
rows AS (
  SELECT coalesce(s.set_name, 'validation') AS set_name, f.target
  FROM f LEFT JOIN s ON s.site = f.site AND s.bucket = f.bucket
), binned AS (
  SELECT set_name, CASE WHEN target = 40 THEN 40 WHEN target >= 0 AND target < 40 THEN CAST(floor(target / 5) * 5 + 5 AS INTEGER) END AS edge
  FROM rows
), totals AS (SELECT set_name, count(*) AS all_rows, count(edge) AS in_range FROM binned GROUP BY set_name),
edges AS (SELECT unnest([0, 5, 10, 15, 20, 25, 30, 35, 40]) AS edge),
counts AS (
  SELECT t.set_name, e.edge, t.all_rows, t.in_range, count(b.edge) AS count
  FROM totals t CROSS JOIN edges e LEFT JOIN binned b ON b.set_name = t.set_name AND b.edge = e.edge
  GROUP BY t.set_name, e.edge, t.all_rows, t.in_range
)
SELECT set_name, edge, count, count / all_rows AS share,
  CASE WHEN in_range > 0 THEN 100.0 * sum(count) OVER (PARTITION BY set_name ORDER BY edge) / in_range END AS cumulative_percent
FROM counts
