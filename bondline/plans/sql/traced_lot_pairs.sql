-- Tested buckets with a running lot paired with every paper-machine record of that lot.
SELECT s.site, s.bucket, s.lot, l.machine, l.made_bucket,
       (epoch_us(s.bucket) - epoch_us(l.made_bucket)) / 60000000.0 AS storage_minutes
FROM ({converting_line_grid_state}) s
JOIN ({paper_machine_lot_records}) l ON l.site = s.site AND l.lot = s.lot
WHERE s.target IS NOT NULL AND s.lot IS NOT NULL
