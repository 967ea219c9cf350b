-- Bond-test outcome per site and product of the consumed parent rolls (most frequent code of the lot).
WITH cat AS ({catalogue_dimension}),
recs AS (
  SELECT DISTINCT r.reading_id, r.site, nullif(regexp_replace(r.result, '^\s+|\s+$', '', 'g'), '') AS lot, r.prod_code
  FROM process_readings r JOIN cat c ON c.source = 'process' AND c.line = r.pl_desc AND c.tag_id = r.var_id AND c.name = 'Lot'
  WHERE r.pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5') AND r.prod_code IS NOT NULL
), counts AS (SELECT site, lot, prod_code, count(*) AS n FROM recs GROUP BY ALL),
products AS (
  SELECT site, lot, prod_code AS product FROM (
    SELECT *, row_number() OVER (PARTITION BY site, lot ORDER BY n DESC, prod_code) AS r FROM counts) WHERE r = 1
), f AS ({bond_features_per_test}),
pairs AS (SELECT DISTINCT p.site, p.bucket, pr.product FROM ({traced_lot_pairs}) p
          LEFT JOIN products pr ON pr.site = p.site AND pr.lot = p.lot WHERE p.storage_minutes >= 0)
SELECT p.site, p.product, count(*) AS buckets, avg(f.target) AS mean_target,
       avg(CASE WHEN f.label = 0 THEN 1.0 ELSE 0.0 END) AS bad_share
FROM pairs p JOIN f ON f.site = p.site AND f.bucket = p.bucket
GROUP BY p.site, p.product
