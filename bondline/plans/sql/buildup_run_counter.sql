-- Build-up counter over traced pairs: position since the last pair whose build-up score is zero, per site.
WITH st AS ({converting_line_grid_state}),
ml AS ({machine_state_at_lots}),
pairs AS (
  SELECT s.site, s.bucket, l.made_bucket, l.machine, l.lot, s.minutes_since_clean, l.pct_euc,
         (epoch_us(s.bucket) - epoch_us(l.made_bucket)) / 60000000.0 AS storage
  FROM st s JOIN ml l ON l.site = s.site AND l.lot = s.lot
  WHERE s.target IS NOT NULL AND s.lot IS NOT NULL
), scored AS (
  SELECT *, pct_euc * (CASE WHEN minutes_since_clean > 15 THEN 1 ELSE 0 END) * (CASE WHEN pct_euc > 40 THEN 4 ELSE 1 END)
            * (CASE WHEN storage > 840 THEN 2 ELSE 1 END) AS score
  FROM pairs
), g AS (
  SELECT *, sum(CASE WHEN score = 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY site ORDER BY bucket, made_bucket, machine, lot ROWS UNBOUNDED PRECEDING) AS grp
  FROM scored
)
SELECT site, bucket, made_bucket, machine, lot, score,
       row_number() OVER (PARTITION BY site, grp ORDER BY bucket, made_bucket, machine, lot) - 1 AS built
FROM g
