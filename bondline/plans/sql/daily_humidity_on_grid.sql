-- Daily humidity on every grid bucket, each value carried forward from the latest day having one.
WITH d AS ({typed_daily_weather}),
g AS (SELECT unnest(generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2023-07-20 00:00:00', INTERVAL 15 MINUTE)) AS bucket),
j AS (SELECT g.bucket, d.max_rh, d.avg_rh, d.min_rh FROM g LEFT JOIN d ON CAST(d.day AS TIMESTAMP) = g.bucket)
SELECT bucket,
  last_value(max_rh IGNORE NULLS) OVER w AS max_rh, last_value(avg_rh IGNORE NULLS) OVER w AS avg_rh,
  last_value(min_rh IGNORE NULLS) OVER w AS min_rh
FROM j WINDOW w AS (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
