-- Distinct converting-line centerline readings of catalogued process tags inside the window.
SELECT DISTINCT reading_id, site, var_id, result_on, result
FROM process_readings
WHERE pl_desc = 'CV1'
  AND var_id IN (SELECT CAST(tag AS BIGINT) FROM tag_catalogue
                 WHERE line = 'CV1' AND source = 'process' AND regexp_full_match(tag, '[0-9]+')
                 GROUP BY tag HAVING count(DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g')) = 1)
  AND result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00'
