-- Humid exposure of every traced pair: daily max humidity summed over grid buckets from made to used on humid days.
WITH weather_days AS ({typed_daily_weather}),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2023-07-20', INTERVAL 1 DAY) t(d)),
day_filled AS (
  SELECT days.day, last_value(w.max_rh IGNORE NULLS) OVER o AS max_rh, last_value(w.avg_rh IGNORE NULLS) OVER o AS avg_rh
  FROM days LEFT JOIN weather_days w ON w.day = days.day
  WINDOW o AS (ORDER BY days.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), grid AS (
  SELECT g.bucket, CASE WHEN d.avg_rh > 64 THEN coalesce(d.max_rh, 0) ELSE 0 END AS w
  FROM (SELECT unnest(generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2023-07-20 00:00:00', INTERVAL 15 MINUTE)) AS bucket) g
  JOIN day_filled d ON d.day = CAST(g.bucket AS DATE)
), p AS ({traced_lot_pairs})
SELECT p.site, p.bucket, p.lot, p.machine, p.made_bucket,
  (SELECT coalesce(sum(g.w), 0) FROM grid g WHERE g.bucket BETWEEN p.made_bucket AND p.bucket) AS exposure
FROM p
