-- Pair features of non-negative storage averaged per tested bucket, with machine shares.
SELECT site, bucket, count(*) AS pairs, avg(storage_minutes) AS storage_minutes, avg(pct_unrefined) AS pct_unrefined,
  avg(viscosity) AS viscosity, avg(humidity) AS humidity, avg(rolls_warm) AS rolls_warm,
  avg(CASE WHEN machine = 'PM1' THEN 1 ELSE 0 END) AS pm1, avg(CASE WHEN machine = 'PM2' THEN 1 ELSE 0 END) AS pm2,
  avg(CASE WHEN machine = 'PM3' THEN 1 ELSE 0 END) AS pm3, avg(CASE WHEN machine = 'PM4' THEN 1 ELSE 0 END) AS pm4,
  avg(CASE WHEN machine = 'PM5' THEN 1 ELSE 0 END) AS pm5
FROM ({traced_pair_features}) WHERE storage_minutes >= 0
GROUP BY site, bucket
