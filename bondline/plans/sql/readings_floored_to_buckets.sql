-- Distinct process readings in the window with their floored 15-minute bucket.
SELECT DISTINCT reading_id, site, make_timestamp((epoch_us(result_on) // 900000000) * 900000000) AS bucket
FROM process_readings
WHERE result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00'
