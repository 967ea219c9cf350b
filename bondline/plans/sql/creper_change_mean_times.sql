-- Per machine and nearest bucket, the count and mean time (truncated to the microsecond) of creper blade changes.
WITH cat AS (
  SELECT line, CAST(tag AS BIGINT) AS var_id FROM tag_catalogue
  WHERE source = 'side' AND regexp_full_match(tag, '[0-9]+') GROUP BY line, tag
  HAVING count(DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g')) = 1 AND min(regexp_replace(name, '^\s+|\s+$', '', 'g')) = 'Creper Blade Change'
), ev AS (
  SELECT DISTINCT s.site, s.pl_desc AS machine,
         CASE WHEN regexp_full_match(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)')
              THEN TRY_CAST(replace(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
  FROM side_readings s JOIN cat c ON c.line = s.pl_desc AND c.var_id = s.var_id
  WHERE s.pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5')
), placed AS (
  SELECT site, machine, ts, epoch_us(ts) AS us,
    (epoch_us(ts) // 900000000 + CASE WHEN 2 * (epoch_us(ts) % 900000000) > 900000000
       OR (2 * (epoch_us(ts) % 900000000) = 900000000 AND (epoch_us(ts) // 900000000) % 2 = 1) THEN 1 ELSE 0 END) * 900000000 AS b
  FROM ev WHERE ts IS NOT NULL
)
SELECT site, machine, make_timestamp(b) AS bucket, count(*) AS events,
       make_timestamp(b + CAST(floor(sum(us - b) / count(*)) AS BIGINT)) AS event_time
FROM placed GROUP BY site, machine, b
