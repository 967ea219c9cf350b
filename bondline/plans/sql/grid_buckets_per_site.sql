-- Every 15-minute grid bucket of the study window for every site of the process readings.
SELECT s.site, g.bucket
FROM (SELECT DISTINCT site FROM process_readings) s,
     (SELECT unnest(generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2023-07-20 00:00:00', INTERVAL 15 MINUTE)) AS bucket) g
