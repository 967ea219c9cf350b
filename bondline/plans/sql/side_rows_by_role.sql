-- Side uploads with a role from the catalogue: lot, event, numeric or unknown.
WITH cat AS ({catalogue_dimension})
SELECT s.result_on, s.site, s.pl_desc, s.var_id, s.result,
  CASE WHEN c.name IS NULL THEN 'unknown' WHEN c.name = 'Lot' THEN 'lot'
       WHEN c.name IN ('Glue Reservoir Cleaned', 'Creper Blade Change', 'Cleaning Blade Change') THEN 'event'
       ELSE 'numeric' END AS role
FROM side_readings s LEFT JOIN cat c ON c.source = 'side' AND c.line = s.pl_desc AND c.tag_id = s.var_id
