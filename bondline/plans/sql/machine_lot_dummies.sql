-- Lot records with one 0/1 column per paper machine.
SELECT site, lot, made_bucket, machine,
  CASE WHEN machine = 'PM1' THEN 1 ELSE 0 END AS pm1, CASE WHEN machine = 'PM2' THEN 1 ELSE 0 END AS pm2,
  CASE WHEN machine = 'PM3' THEN 1 ELSE 0 END AS pm3, CASE WHEN machine = 'PM4' THEN 1 ELSE 0 END AS pm4,
  CASE WHEN machine = 'PM5' THEN 1 ELSE 0 END AS pm5
FROM ({paper_machine_lot_records})
