-- Monthly readings, replays, unreadable values and late entries per site, catalogue entry and month.
WITH cat AS (SELECT * FROM ({catalogue_dimension}) WHERE source IN ('process', 'lab')),
raw AS (
  SELECT 'process' AS source, reading_id, site, pl_desc, var_id, result_on, entry_on, result FROM process_readings
  UNION ALL SELECT 'lab', reading_id, site, pl_desc, var_id, result_on, entry_on, result FROM lab_readings
), per_id AS (
  SELECT source, reading_id, site, pl_desc, var_id, result_on, entry_on, result, count(*) AS copies
  FROM raw WHERE result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-08-01 00:00:00'
  GROUP BY ALL
), named AS (
  SELECT p.*, c.name, c.tag FROM per_id p JOIN cat c ON c.source = p.source AND c.line = p.pl_desc AND c.tag_id = p.var_id
), counts AS (
  SELECT site, pl_desc AS line, source, tag, CAST(date_trunc('month', result_on) AS DATE) AS month,
    count(*) AS rows, sum(copies - 1) AS replays,
    count(*) FILTER (WHERE name <> 'Lot' AND NOT coalesce(regexp_full_match(regexp_replace(result, '^\s+|\s+$', '', 'g'),
                     '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?'), false)) AS unreadable,
    count(*) FILTER (WHERE epoch_us(entry_on) - epoch_us(result_on) > 86400000000) AS late
  FROM named GROUP BY ALL
), sites AS (SELECT DISTINCT site FROM raw),
months AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2023-07-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT s.site, c.line, c.source, c.tag, c.name, m.month,
  coalesce(k.rows, 0) AS rows, coalesce(k.replays, 0) AS replays, coalesce(k.unreadable, 0) AS unreadable, coalesce(k.late, 0) AS late
FROM sites s CROSS JOIN cat c CROSS JOIN months m
LEFT JOIN counts k ON k.site = s.site AND k.line = c.line AND k.source = c.source AND k.tag = c.tag AND k.month = m.month
