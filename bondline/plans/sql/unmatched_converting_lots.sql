-- Converting-line lots (trimmed, sentinel removed) with no paper-machine lot record at the same site.
WITH used AS (
  SELECT DISTINCT reading_id, site, result_on, nullif(regexp_replace(result, '^\s+|\s+$', '', 'g'), '') AS lot
  FROM lab_readings
  WHERE pl_desc = 'CV1'
    AND var_id IN (SELECT CAST(tag AS BIGINT) FROM tag_catalogue WHERE line = 'CV1' AND source = 'lab' AND trim(name) = 'Lot')
)
SELECT site, lot, count(DISTINCT reading_id) AS records, min(result_on) AS first_seen, max(result_on) AS last_seen
FROM used
WHERE lot IS NOT NULL AND lot <> 'No Running PR'
  AND NOT EXISTS (SELECT 1 FROM ({paper_machine_lot_records}) l WHERE l.site = used.site AND l.lot = used.lot)
GROUP BY site, lot
