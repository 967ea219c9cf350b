-- One complete feature row per tested converting-line bucket: lots traced to their making,
-- machine state carried forward to the made bucket, humid exposure in storage, averaged per bucket.
WITH cat AS (
  SELECT line, source, CAST(tag AS BIGINT) AS var_id, min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name
  FROM tag_catalogue WHERE regexp_full_match(tag, '[0-9]+')
  GROUP BY line, source, tag HAVING count(DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g')) = 1
), state AS ({converting_line_grid_state}),
lots AS ({paper_machine_lot_records}),
readings AS (
  SELECT r.site, r.pl_desc AS machine, make_timestamp((epoch_us(r.result_on) // 900000000) * 900000000) AS bucket, c.name,
         CASE WHEN regexp_full_match(regexp_replace(r.result, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(r.result, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x
  FROM (SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result, 'process' AS source FROM process_readings
        WHERE pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5')
          AND result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00'
        UNION ALL
        SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result, 'lab' FROM lab_readings
        WHERE pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5')
          AND result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00') r
  JOIN cat c ON c.source = r.source AND c.line = r.pl_desc AND c.var_id = r.var_id
), means AS (
  SELECT site, machine, bucket,
    avg(x) FILTER (WHERE name = 'Reel Moisture') AS reel_moisture, avg(x) FILTER (WHERE name = '% Refined') AS pct_refined,
    avg(x) FILTER (WHERE name = '% Broke') AS pct_broke, avg(x) FILTER (WHERE name = 'Wet Burst') AS wet_burst,
    avg(x) FILTER (WHERE name = 'Caliper A Roll') AS caliper_a, avg(x) FILTER (WHERE name = 'Caliper B Roll') AS caliper_b
  FROM readings GROUP BY ALL
), probes AS (SELECT DISTINCT site, machine, made_bucket AS bucket FROM lots),
keys AS (SELECT site, machine, bucket FROM means UNION SELECT site, machine, bucket FROM probes),
filled AS (
  SELECT k.site, k.machine, k.bucket,
    last_value(m.reel_moisture IGNORE NULLS) OVER w AS reel_moisture, last_value(m.pct_refined IGNORE NULLS) OVER w AS pct_refined,
    last_value(m.pct_broke IGNORE NULLS) OVER w AS pct_broke, last_value(m.wet_burst IGNORE NULLS) OVER w AS wet_burst,
    last_value(m.caliper_a IGNORE NULLS) OVER w AS caliper_a, last_value(m.caliper_b IGNORE NULLS) OVER w AS caliper_b
  FROM keys k LEFT JOIN means m ON m.site = k.site AND m.machine = k.machine AND m.bucket = k.bucket
  WINDOW w AS (PARTITION BY k.site, k.machine ORDER BY k.bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), weather_days AS ({typed_daily_weather}),
days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2023-07-20', INTERVAL 1 DAY) t(d)
), day_filled AS (
  SELECT days.day,
    last_value(w.max_rh IGNORE NULLS) OVER o AS max_rh, last_value(w.avg_rh IGNORE NULLS) OVER o AS avg_rh
  FROM days LEFT JOIN weather_days w ON w.day = days.day
  WINDOW o AS (ORDER BY days.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), grid AS (
  SELECT g.bucket, CASE WHEN d.avg_rh > 64 THEN coalesce(d.max_rh, 0) ELSE 0 END AS w
  FROM (SELECT unnest(generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2023-07-20 00:00:00', INTERVAL 15 MINUTE)) AS bucket) g
  JOIN day_filled d ON d.day = CAST(g.bucket AS DATE)
), pairs AS (
  SELECT s.site, s.bucket, s.target, s.target_stddev, s.average_emboss, s.minutes_since_clean,
         s.glue_flow * s.glue_solids / nullif(s.glue_temp, 0) AS viscosity,
         (epoch_us(s.bucket) - epoch_us(l.made_bucket)) / 60000000.0 AS storage_minutes,
         l.made_bucket, f.reel_moisture, f.pct_refined, f.pct_broke, f.wet_burst, f.caliper_a, f.caliper_b
  FROM state s
  JOIN lots l ON l.site = s.site AND l.lot = s.lot
  LEFT JOIN filled f ON f.site = l.site AND f.machine = l.machine AND f.bucket = l.made_bucket
  WHERE s.target IS NOT NULL AND s.lot IS NOT NULL
), exposed AS (
  SELECT p.*, 100 - pct_refined - pct_broke AS pct_unrefined,
    (SELECT coalesce(sum(g.w), 0) FROM grid g WHERE g.bucket BETWEEN p.made_bucket AND p.bucket) AS exposure
  FROM pairs p WHERE storage_minutes >= 0
), complete AS (
  SELECT *, exposure * ((caliper_a + caliper_b) / 2 + wet_burst + reel_moisture) / 10000 AS humidity_exposure FROM exposed
)
SELECT site, bucket,
  CASE WHEN bucket >= TIMESTAMP '2023-06-01 00:00:00' THEN 'validation' ELSE 'development' END AS split,
  any_value(target) AS target, any_value(target_stddev) AS target_stddev,
  CASE WHEN any_value(target) > 11 THEN 1 ELSE 0 END AS label,
  avg(storage_minutes) AS storage_minutes, avg(pct_unrefined) AS pct_unrefined, avg(viscosity) AS viscosity,
  avg(average_emboss) AS average_emboss, avg(minutes_since_clean) AS minutes_since_clean,
  avg(humidity_exposure) AS humidity_exposure, count(*) AS pairs
FROM complete
WHERE storage_minutes IS NOT NULL AND pct_unrefined IS NOT NULL AND viscosity IS NOT NULL AND average_emboss IS NOT NULL
  AND minutes_since_clean IS NOT NULL AND humidity_exposure IS NOT NULL
GROUP BY site, bucket
