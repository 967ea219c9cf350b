-- Side measures per nearest bucket (halves to even): means of the per-time means.
WITH w AS (SELECT *, epoch_us(ts) // 900000000 AS q, epoch_us(ts) % 900000000 AS r FROM ({side_measures_by_time}))
SELECT site,
  make_timestamp((q + CASE WHEN 2 * r > 900000000 OR (2 * r = 900000000 AND q % 2 = 1) THEN 1 ELSE 0 END) * 900000000) AS bucket,
  avg(glue_solids) AS glue_solids, avg(anilox_nip_os) AS anilox_nip_os, avg(anilox_nip_center) AS anilox_nip_center,
  avg(anilox_nip_ds) AS anilox_nip_ds, avg(marrying_nip_avg) AS marrying_nip_avg, avg(pressure_nip_avg) AS pressure_nip_avg,
  avg(applicator_gap_avg) AS applicator_gap_avg
FROM w GROUP BY ALL
