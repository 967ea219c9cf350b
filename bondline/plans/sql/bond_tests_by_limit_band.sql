-- Bond tests per site, month and limit band (4, 7, 18), with zero bands.
WITH t AS (
  SELECT site, CAST(date_trunc('month', bucket) AS DATE) AS month,
         CASE WHEN target < 4 THEN 'below_4' WHEN target < 7 THEN '4_to_7' WHEN target <= 18 THEN '7_to_18' ELSE 'above_18' END AS band
  FROM ({bond_test_targets})
), months AS (SELECT site, month, count(*) AS total FROM t GROUP BY ALL),
bands AS (SELECT unnest(['below_4', '4_to_7', '7_to_18', 'above_18']) AS band)
SELECT m.site, m.month, b.band, count(t.band) AS tests, count(t.band) / m.total AS share
FROM months m CROSS JOIN bands b LEFT JOIN t ON t.site = m.site AND t.month = m.month AND t.band = b.band
GROUP BY m.site, m.month, b.band, m.total
