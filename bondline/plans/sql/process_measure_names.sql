-- Each distinct process reading with the shared measure name of its tag.
WITH cat AS ({catalogue_dimension})
SELECT r.reading_id, r.pl_desc, r.var_id, c.name
FROM (SELECT DISTINCT reading_id, pl_desc, var_id FROM process_readings) r
LEFT JOIN cat c ON c.source = 'process' AND c.line = r.pl_desc AND c.tag_id = r.var_id
