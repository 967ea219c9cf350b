-- Converting-line lab lot records with the no-lot sentinel made null.
SELECT DISTINCT reading_id, site, result_on, CASE WHEN result = 'No Running PR' THEN NULL ELSE result END AS lot
FROM lab_readings
WHERE pl_desc = 'CV1'
  AND var_id IN (SELECT CAST(tag AS BIGINT) FROM tag_catalogue WHERE line = 'CV1' AND source = 'lab' AND name = 'Lot')
