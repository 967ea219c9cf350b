-- Per site and bucket, the lot of the last converting-line lot record (null when it names none).
SELECT site, make_timestamp((epoch_us(result_on) // 900000000) * 900000000) AS bucket, arg_max_null(lot, (result_on, reading_id)) AS lot
FROM ({converting_line_lot_records})
WHERE result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00'
GROUP BY ALL
