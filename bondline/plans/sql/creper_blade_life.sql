-- Minutes from each grid bucket back to the latest creper change placed at or before it (nearest bucket,
-- halves to even; latest time per bucket), clamped at 0, per machine.
WITH ev AS (
  SELECT site, machine, ts, epoch_us(ts) // 900000000 AS q, epoch_us(ts) % 900000000 AS r
  FROM ({blade_change_marks}) WHERE name = 'Creper Blade Change' AND ts IS NOT NULL
), placed AS (
  SELECT site, machine,
         make_timestamp((q + CASE WHEN 2 * r > 900000000 OR (2 * r = 900000000 AND q % 2 = 1) THEN 1 ELSE 0 END) * 900000000) AS bucket,
         max(ts) AS event_ts
  FROM ev GROUP BY ALL
), grid AS (
  SELECT g.site, m.machine, g.bucket FROM ({grid_buckets_per_site}) g
  CROSS JOIN (SELECT unnest(['PM1', 'PM2', 'PM3', 'PM4', 'PM5']) AS machine) m
), latest AS (
  SELECT g.site, g.machine, g.bucket,
    (SELECT arg_max(p.event_ts, p.bucket) FROM placed p WHERE p.site = g.site AND p.machine = g.machine AND p.bucket <= g.bucket) AS t
  FROM grid g
)
SELECT site, machine, bucket,
  CASE WHEN t > bucket THEN 0 ELSE (epoch_us(bucket) - epoch_us(t)) / 60000000.0 END AS minutes
FROM latest
