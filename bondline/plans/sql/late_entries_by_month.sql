-- Readings entered more than a day late per source, site and month, with the bond-test buckets they touch.
WITH cat AS ({catalogue_dimension}),
r AS (
  SELECT 'process' AS source, site, pl_desc, var_id, result_on, entry_on FROM (SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, entry_on FROM process_readings)
  UNION ALL
  SELECT 'lab', site, pl_desc, var_id, result_on, entry_on FROM (SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, entry_on FROM lab_readings)
), n AS (
  SELECT r.*, c.name, epoch_us(entry_on) - epoch_us(result_on) AS lag FROM r
  LEFT JOIN cat c ON c.source = r.source AND c.line = r.pl_desc AND c.tag_id = r.var_id
)
SELECT source, site, CAST(date_trunc('month', result_on) AS DATE) AS month, count(*) AS readings,
  count(*) FILTER (WHERE lag > 86400000000) AS late, max(lag) / 3600000000.0 AS max_lag_hours,
  count(DISTINCT CASE WHEN source = 'lab' AND lag > 86400000000 AND pl_desc = 'CV1'
                       AND (name LIKE 'Bond %' OR name LIKE 'Pos %')
                      THEN make_timestamp((epoch_us(result_on) // 900000000) * 900000000) END) AS affected_buckets
FROM n GROUP BY ALL
