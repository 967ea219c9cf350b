-- Filled converting-line state per site and grid bucket: process, lab and side means carried
-- forward, the running lot, minutes since the last passed glue check, and the unfilled target.
WITH cat AS (
  SELECT line, source, CAST(tag AS BIGINT) AS var_id, min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name
  FROM tag_catalogue WHERE regexp_full_match(tag, '[0-9]+')
  GROUP BY line, source, tag HAVING count(DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g')) = 1
), proc AS (
  SELECT r.site, make_timestamp((epoch_us(r.result_on) // 900000000) * 900000000) AS bucket, c.name,
         regexp_replace(r.result, '^\s+|\s+$', '', 'g') AS t
  FROM (SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result FROM process_readings
        WHERE pl_desc = 'CV1' AND result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00') r
  JOIN cat c ON c.source = 'process' AND c.line = r.pl_desc AND c.var_id = r.var_id
), proc_means AS (
  SELECT site, bucket,
    avg(TRY_CAST(t AS DOUBLE)) FILTER (WHERE name = 'Glue Flow' AND regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AS glue_flow,
    avg(TRY_CAST(t AS DOUBLE)) FILTER (WHERE name = 'Glue Temp' AND regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AS glue_temp,
    avg(TRY_CAST(t AS DOUBLE)) FILTER (WHERE name = 'Line Speed' AND regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AS line_speed
  FROM proc GROUP BY ALL
), lab AS (
  SELECT r.site, r.reading_id, r.result_on, make_timestamp((epoch_us(r.result_on) // 900000000) * 900000000) AS bucket, c.name,
         regexp_replace(r.result, '^\s+|\s+$', '', 'g') AS t
  FROM (SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result FROM lab_readings
        WHERE pl_desc = 'CV1' AND result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00') r
  JOIN cat c ON c.source = 'lab' AND c.line = r.pl_desc AND c.var_id = r.var_id
), lab_means AS (
  SELECT site, bucket,
    avg(TRY_CAST(t AS DOUBLE)) FILTER (WHERE name = 'Emboss Average' AND regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AS average_emboss,
    arg_max_null(CASE WHEN t = 'No Running PR' THEN NULL ELSE t END, (result_on, reading_id)) FILTER (WHERE name = 'Lot') AS lot
  FROM lab GROUP BY ALL
), targets_old_first AS (
  SELECT site, bucket,
         coalesce(max(target) FILTER (WHERE protocol = 'old'), max(target) FILTER (WHERE protocol = 'new')) AS target,
         CASE WHEN count(*) FILTER (WHERE protocol = 'old') > 0 THEN max(target_stddev) FILTER (WHERE protocol = 'old')
              ELSE max(target_stddev) FILTER (WHERE protocol = 'new') END AS target_stddev
  FROM ({bond_test_targets}) GROUP BY ALL
), side_rows AS (
  SELECT DISTINCT s.result_on, s.site, s.pl_desc, s.var_id, s.result FROM side_readings s
), side AS (
  SELECT s.site, c.name, s.result,
         CASE WHEN regexp_full_match(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)')
              THEN TRY_CAST(replace(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
  FROM side_rows s JOIN cat c ON c.source = 'side' AND c.line = s.pl_desc AND c.var_id = s.var_id
  WHERE s.pl_desc = 'CV1'
), solids_per_ts_named AS (
  SELECT site, ts, avg(TRY_CAST(regexp_replace(result, '^\s+|\s+$', '', 'g') AS DOUBLE))
           FILTER (WHERE name = 'Glue Solids' AND regexp_full_match(regexp_replace(result, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AS x
  FROM side WHERE ts IS NOT NULL AND name IN ('Glue Solids', 'Anilox Nip OS', 'Anilox Nip Center', 'Anilox Nip DS',
                                              'Marrying Nip Avg', 'Pressure Nip Avg', 'Applicator Gap Avg')
  GROUP BY ALL
), rounded AS (
  SELECT *, epoch_us(ts) // 900000000 AS q, epoch_us(ts) % 900000000 AS r FROM solids_per_ts_named
), solids AS (
  SELECT site, make_timestamp((q + CASE WHEN 2 * r > 900000000 OR (2 * r = 900000000 AND q % 2 = 1) THEN 1 ELSE 0 END) * 900000000) AS bucket,
         avg(x) AS glue_solids
  FROM rounded GROUP BY ALL
), pass_rounded AS (
  SELECT site, ts, epoch_us(ts) // 900000000 AS q, epoch_us(ts) % 900000000 AS r
  FROM side WHERE name = 'Glue Reservoir Cleaned' AND result = 'Pass' AND ts IS NOT NULL
), passes AS (
  SELECT site, make_timestamp((q + CASE WHEN 2 * r > 900000000 OR (2 * r = 900000000 AND q % 2 = 1) THEN 1 ELSE 0 END) * 900000000) AS bucket,
         max(ts) AS pass_ts
  FROM pass_rounded GROUP BY ALL
), spine AS ({grid_buckets_per_site}),
keys AS (
  SELECT site, bucket FROM spine UNION SELECT site, bucket FROM proc_means UNION SELECT site, bucket FROM lab_means
  UNION SELECT site, bucket FROM solids UNION SELECT site, bucket FROM passes
), merged AS (
  SELECT k.site, k.bucket, (sp.bucket IS NOT NULL) AS in_grid, p.glue_flow, p.glue_temp, p.line_speed, s.glue_solids,
         l.average_emboss, l.lot, ps.pass_ts, tg.target, tg.target_stddev
  FROM keys k
  LEFT JOIN spine sp ON sp.site = k.site AND sp.bucket = k.bucket
  LEFT JOIN proc_means p ON p.site = k.site AND p.bucket = k.bucket
  LEFT JOIN lab_means l ON l.site = k.site AND l.bucket = k.bucket
  LEFT JOIN solids s ON s.site = k.site AND s.bucket = k.bucket
  LEFT JOIN passes ps ON ps.site = k.site AND ps.bucket = k.bucket
  LEFT JOIN targets_old_first tg ON tg.site = k.site AND tg.bucket = k.bucket
), filled AS (
  SELECT site, bucket, in_grid, target, target_stddev,
    last_value(glue_flow IGNORE NULLS) OVER w AS glue_flow,
    last_value(glue_temp IGNORE NULLS) OVER w AS glue_temp,
    last_value(line_speed IGNORE NULLS) OVER w AS line_speed,
    last_value(glue_solids IGNORE NULLS) OVER w AS glue_solids,
    last_value(average_emboss IGNORE NULLS) OVER w AS average_emboss,
    last_value(lot IGNORE NULLS) OVER w AS lot,
    last_value(pass_ts IGNORE NULLS) OVER w AS pass_ts
  FROM merged
  WINDOW w AS (PARTITION BY site ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT site, bucket, glue_flow, glue_temp, line_speed, glue_solids, average_emboss,
       CASE WHEN pass_ts > bucket THEN 0 ELSE (epoch_us(bucket) - epoch_us(pass_ts)) / 60000000.0 END AS minutes_since_clean,
       lot, target, target_stddev
FROM filled WHERE in_grid
