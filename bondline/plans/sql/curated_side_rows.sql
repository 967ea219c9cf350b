-- Side uploads with parsed times, copies removed, rows classed as lot, pass/fail or measure; bad times
-- and uncatalogued tags left out.
WITH keys AS (
  SELECT k.line, k.var_id, d.name FROM
    (SELECT DISTINCT line, CAST(tag AS BIGINT) AS var_id FROM tag_catalogue WHERE source = 'side' AND regexp_full_match(tag, '[0-9]+')) k
  LEFT JOIN (SELECT line, tag_id, name FROM ({catalogue_dimension}) WHERE source = 'side') d ON d.line = k.line AND d.tag_id = k.var_id
), s AS (
  SELECT d.*, k.name,
    CASE WHEN regexp_full_match(regexp_replace(d.result_on, '^\s+|\s+$', '', 'g'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)')
         THEN TRY_CAST(replace(regexp_replace(d.result_on, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN k.name = 'Lot' THEN 'lot' WHEN k.name = 'Glue Reservoir Cleaned' THEN 'pass_fail' ELSE 'measure' END AS kind,
    nullif(regexp_replace(d.result, '^\s+|\s+$', '', 'g'), '') AS result_text
  FROM (SELECT DISTINCT result_on, site, pl_desc, var_id, result FROM side_readings) d
  JOIN keys k ON k.line = d.pl_desc AND k.var_id = d.var_id
)
SELECT ts, site, pl_desc, var_id, kind, result_text,
  CASE WHEN kind = 'measure' AND regexp_full_match(result_text, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(result_text AS DOUBLE) END AS value,
  CASE WHEN kind = 'pass_fail' THEN coalesce(result = 'Pass', false) END AS passed
FROM s WHERE ts IS NOT NULL
