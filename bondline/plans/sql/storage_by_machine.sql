-- Per site and machine: traced pairs, negative pairs and nearest-rank storage percentiles; plus a
-- per-site row (machine null) counting tested buckets whose lot matches no record.
WITH st AS (SELECT * FROM ({converting_line_grid_state}) WHERE target IS NOT NULL AND lot IS NOT NULL),
lots AS ({paper_machine_lot_records}),
pairs AS (
  SELECT s.site, l.machine, s.bucket, l.made_bucket, (epoch_us(s.bucket) - epoch_us(l.made_bucket)) / 60000000.0 AS storage
  FROM st s JOIN lots l ON l.site = s.site AND l.lot = s.lot
)
SELECT site, machine, count(*) AS pairs, count(*) FILTER (WHERE made_bucket > bucket) AS negative_pairs, 0 AS unmatched_buckets,
  quantile_disc(storage, 0.5) FILTER (WHERE storage >= 0) AS median_storage_minutes,
  quantile_disc(storage, 0.9) FILTER (WHERE storage >= 0) AS p90_storage_minutes
FROM pairs GROUP BY site, machine
UNION ALL
SELECT site, NULL, 0, 0, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lots l WHERE l.site = st.site AND l.lot = st.lot)), NULL, NULL
FROM st GROUP BY site
