-- Every paper-machine lot record with the machine's carried-forward state (and % Euc) and blade clocks at its made bucket.
WITH cat AS (
  SELECT line, source, CAST(tag AS BIGINT) AS var_id, min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name
  FROM tag_catalogue WHERE regexp_full_match(tag, '[0-9]+')
  GROUP BY line, source, tag HAVING count(DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g')) = 1
), lots AS ({paper_machine_lot_records}),
readings AS (
  SELECT r.site, r.pl_desc AS machine, r.result_on, c.name,
         CASE WHEN regexp_full_match(regexp_replace(r.result, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(r.result, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x
  FROM (SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result, 'process' AS source FROM process_readings
        WHERE pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5')
        UNION ALL
        SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result, 'lab' FROM lab_readings
        WHERE pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5')) r
  JOIN cat c ON c.source = r.source AND c.line = r.pl_desc AND c.var_id = r.var_id
  UNION ALL
  SELECT DISTINCT site, 'PM3', ts, 'Headbox Pressure', CASE WHEN isnan(value_double) THEN NULL ELSE value_double END
  FROM historian WHERE tag_name = 'PM3.HBX_PRS.PV'
), windowed AS (
  SELECT site, machine, make_timestamp((epoch_us(result_on) // 900000000) * 900000000) AS bucket, name, x FROM readings
  WHERE result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00'
), means AS (
  SELECT site, machine, bucket,
    avg(x) FILTER (WHERE name = 'Reel Moisture') AS reel_moisture, avg(x) FILTER (WHERE name = '% Refined') AS pct_refined,
    avg(x) FILTER (WHERE name = '% Broke') AS pct_broke, avg(x) FILTER (WHERE name = 'Kymene') AS kymene,
    avg(x) FILTER (WHERE name = 'CMC') AS cmc, avg(x) FILTER (WHERE name = 'Wet Burst') AS wet_burst,
    avg(x) FILTER (WHERE name = 'Caliper A Roll') AS caliper_a, avg(x) FILTER (WHERE name = 'Caliper B Roll') AS caliper_b,
    avg(x) FILTER (WHERE name = 'Headbox Pressure') AS headbox_pressure,
    avg(x) FILTER (WHERE name = '% Euc') AS pct_euc
  FROM windowed GROUP BY ALL
), side AS (
  SELECT s.site, s.pl_desc AS machine, c.name,
         CASE WHEN regexp_full_match(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)')
              THEN TRY_CAST(replace(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
  FROM side_readings s JOIN cat c ON c.source = 'side' AND c.line = s.pl_desc AND c.var_id = s.var_id
  WHERE s.pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5') AND c.name IN ('Creper Blade Change', 'Cleaning Blade Change')
), creper AS (
  SELECT site, machine,
         make_timestamp((epoch_us(ts) // 900000000 + CASE WHEN 2 * (epoch_us(ts) % 900000000) > 900000000
              OR (2 * (epoch_us(ts) % 900000000) = 900000000 AND (epoch_us(ts) // 900000000) % 2 = 1) THEN 1 ELSE 0 END) * 900000000) AS bucket,
         max(ts) AS creper_ts
  FROM side WHERE name = 'Creper Blade Change' AND ts IS NOT NULL GROUP BY ALL
), blade AS (
  SELECT DISTINCT site, machine, make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS bucket
  FROM side WHERE name = 'Cleaning Blade Change' AND ts IS NOT NULL
), keys AS (
  SELECT site, machine, bucket FROM means UNION SELECT site, machine, bucket FROM creper
  UNION SELECT site, machine, bucket FROM blade UNION SELECT DISTINCT site, machine, made_bucket FROM lots
), filled AS (
  SELECT k.site, k.machine, k.bucket,
    last_value(m.reel_moisture IGNORE NULLS) OVER w AS reel_moisture, last_value(m.pct_refined IGNORE NULLS) OVER w AS pct_refined,
    last_value(m.pct_broke IGNORE NULLS) OVER w AS pct_broke, last_value(m.kymene IGNORE NULLS) OVER w AS kymene,
    last_value(m.cmc IGNORE NULLS) OVER w AS cmc, last_value(m.wet_burst IGNORE NULLS) OVER w AS wet_burst,
    last_value(m.caliper_a IGNORE NULLS) OVER w AS caliper_a, last_value(m.caliper_b IGNORE NULLS) OVER w AS caliper_b,
    last_value(m.headbox_pressure IGNORE NULLS) OVER w AS headbox_pressure,
    last_value(m.pct_euc IGNORE NULLS) OVER w AS pct_euc,
    last_value(c.creper_ts IGNORE NULLS) OVER w AS creper_ts,
    last_value(b.bucket IGNORE NULLS) OVER w AS blade_bucket
  FROM keys k
  LEFT JOIN means m ON m.site = k.site AND m.machine = k.machine AND m.bucket = k.bucket
  LEFT JOIN creper c ON c.site = k.site AND c.machine = k.machine AND c.bucket = k.bucket
  LEFT JOIN blade b ON b.site = k.site AND b.machine = k.machine AND b.bucket = k.bucket
  WINDOW w AS (PARTITION BY k.site, k.machine ORDER BY k.bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT l.site, l.machine, l.lot, l.made_bucket, f.reel_moisture, f.pct_refined, f.pct_broke,
       100 - f.pct_refined - f.pct_broke AS pct_unrefined, f.kymene, f.cmc, f.wet_burst, f.caliper_a, f.caliper_b,
       f.headbox_pressure,
       CASE WHEN f.creper_ts > l.made_bucket THEN 0 ELSE (epoch_us(l.made_bucket) - epoch_us(f.creper_ts)) / 60000000.0 END AS minutes_since_creper_change,
       (epoch_us(l.made_bucket) - epoch_us(f.blade_bucket)) / 60000000.0 AS blade_life_minutes,
       f.pct_euc
FROM lots l JOIN filled f ON f.site = l.site AND f.machine = l.machine AND f.bucket = l.made_bucket
