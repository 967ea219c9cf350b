-- Distinct lab readings with stripped text, decimal value, lot flag and lot (sentinel made null);
-- uncatalogued keys and unreadable non-lot values left out.
WITH keys AS (
  SELECT k.line, k.var_id, d.name FROM
    (SELECT DISTINCT line, CAST(tag AS BIGINT) AS var_id FROM tag_catalogue WHERE source = 'lab' AND regexp_full_match(tag, '[0-9]+')) k
  LEFT JOIN (SELECT line, tag_id, name FROM ({catalogue_dimension}) WHERE source = 'lab') d ON d.line = k.line AND d.tag_id = k.var_id
), r AS (
  SELECT d.*, coalesce(k.name = 'Lot', false) AS is_lot, nullif(regexp_replace(d.result, '^\s+|\s+$', '', 'g'), '') AS result_text
  FROM (SELECT DISTINCT * FROM lab_readings) d JOIN keys k ON k.line = d.pl_desc AND k.var_id = d.var_id
), v AS (
  SELECT *, CASE WHEN NOT is_lot AND regexp_full_match(result_text, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(result_text AS DOUBLE) END AS value FROM r
)
SELECT reading_id, result_on, entry_on, site, pl_desc, var_id, result_text, value, is_lot,
  CASE WHEN is_lot AND result_text <> 'No Running PR' THEN result_text END AS lot
FROM v WHERE is_lot OR result_text IS NULL OR value IS NOT NULL
