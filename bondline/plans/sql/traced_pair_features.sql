-- Derived process features of every traced pair: unrefined share, wet/dry strength, warm rolls,
-- glue viscosity, caliper average and the humidity term.
WITH st AS ({converting_line_grid_state}),
ml AS ({machine_state_at_lots}),
weather_days AS ({typed_daily_weather}),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2023-07-20', INTERVAL 1 DAY) t(d)),
day_filled AS (
  SELECT days.day, last_value(w.max_rh IGNORE NULLS) OVER o AS max_rh, last_value(w.avg_rh IGNORE NULLS) OVER o AS avg_rh
  FROM days LEFT JOIN weather_days w ON w.day = days.day
  WINDOW o AS (ORDER BY days.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), grid AS (
  SELECT g.bucket, CASE WHEN d.avg_rh > 64 THEN coalesce(d.max_rh, 0) ELSE 0 END AS w
  FROM (SELECT unnest(generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2023-07-20 00:00:00', INTERVAL 15 MINUTE)) AS bucket) g
  JOIN day_filled d ON d.day = CAST(g.bucket AS DATE)
), pairs AS (
  SELECT s.site, s.bucket, s.lot, l.machine, l.made_bucket, s.minutes_since_clean, s.glue_flow, s.glue_solids, s.glue_temp,
         l.pct_refined, l.pct_broke, l.kymene, l.cmc, l.caliper_a, l.caliper_b, l.wet_burst, l.reel_moisture,
         (epoch_us(s.bucket) - epoch_us(l.made_bucket)) / 60000000.0 AS storage_minutes,
         (SELECT coalesce(sum(g.w), 0) FROM grid g WHERE g.bucket BETWEEN l.made_bucket AND s.bucket) AS exposure
  FROM st s JOIN ml l ON l.site = s.site AND l.lot = s.lot
  WHERE s.target IS NOT NULL AND s.lot IS NOT NULL
)
SELECT site, bucket, lot, machine, made_bucket, storage_minutes,
  100 - pct_refined - pct_broke AS pct_unrefined,
  kymene / nullif(cmc, 0) AS wet_dry_strength,
  CASE WHEN minutes_since_clean > 20 THEN 1 ELSE 0 END AS rolls_warm,
  glue_flow * glue_solids / nullif(glue_temp, 0) AS viscosity,
  (caliper_a + caliper_b) / 2 AS caliper_average,
  exposure * ((caliper_a + caliper_b) / 2 + wet_burst + reel_moisture) / 10000 AS humidity
FROM pairs
