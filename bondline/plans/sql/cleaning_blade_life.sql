-- Minutes from each grid bucket back to the latest floored bucket with a cleaning blade change, per machine.
WITH marks AS (
  SELECT DISTINCT site, machine, make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS bucket
  FROM ({blade_change_marks}) WHERE name = 'Cleaning Blade Change' AND ts IS NOT NULL
), grid AS (
  SELECT g.site, m.machine, g.bucket FROM ({grid_buckets_per_site}) g
  CROSS JOIN (SELECT unnest(['PM1', 'PM2', 'PM3', 'PM4', 'PM5']) AS machine) m
)
SELECT g.site, g.machine, g.bucket,
  (epoch_us(g.bucket) - epoch_us((SELECT max(k.bucket) FROM marks k WHERE k.site = g.site AND k.machine = g.machine
                                  AND k.bucket <= g.bucket))) / 60000000.0 AS minutes
FROM grid g
