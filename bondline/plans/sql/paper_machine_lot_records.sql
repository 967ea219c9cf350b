-- Paper-machine lot records: floored process records in the window plus rounded side records on the grid.
WITH cat AS (
  SELECT line, source, CAST(tag AS BIGINT) AS var_id, min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name
  FROM tag_catalogue WHERE regexp_full_match(tag, '[0-9]+')
  GROUP BY line, source, tag HAVING count(DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g')) = 1
), proc AS (
  SELECT r.site, r.pl_desc AS machine, nullif(regexp_replace(r.result, '^\s+|\s+$', '', 'g'), '') AS lot,
         make_timestamp((epoch_us(r.result_on) // 900000000) * 900000000) AS made_bucket, 'process' AS origin
  FROM (SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result FROM process_readings
        WHERE pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5')
          AND result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00') r
  JOIN cat c ON c.source = 'process' AND c.line = r.pl_desc AND c.var_id = r.var_id AND c.name = 'Lot'
), side AS (
  SELECT s.site, s.pl_desc AS machine, nullif(regexp_replace(s.result, '^\s+|\s+$', '', 'g'), '') AS lot,
         CASE WHEN regexp_full_match(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)')
              THEN TRY_CAST(replace(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
  FROM side_readings s JOIN cat c ON c.source = 'side' AND c.line = s.pl_desc AND c.var_id = s.var_id AND c.name = 'Lot'
  WHERE s.pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5')
), side_rounded AS (
  SELECT site, machine, lot, epoch_us(ts) // 900000000 AS q, epoch_us(ts) % 900000000 AS r FROM side WHERE ts IS NOT NULL
), side_placed AS (
  SELECT site, machine, lot,
         make_timestamp((q + CASE WHEN 2 * r > 900000000 OR (2 * r = 900000000 AND q % 2 = 1) THEN 1 ELSE 0 END) * 900000000) AS made_bucket,
         'side' AS origin
  FROM side_rounded
)
SELECT site, machine, lot, made_bucket, origin FROM proc WHERE lot IS NOT NULL
UNION ALL
SELECT site, machine, lot, made_bucket, origin FROM side_placed
WHERE lot IS NOT NULL AND made_bucket BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2023-07-20 00:00:00'
