-- Converting-line side measures wide on their parsed time, copies removed, means of decimal readings.
WITH cat AS ({catalogue_dimension}),
s AS (
  SELECT d.site, c.name, regexp_replace(d.result, '^\s+|\s+$', '', 'g') AS t,
         CASE WHEN regexp_full_match(regexp_replace(d.result_on, '^\s+|\s+$', '', 'g'),
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)')
              THEN TRY_CAST(replace(regexp_replace(d.result_on, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
  FROM (SELECT DISTINCT result_on, site, pl_desc, var_id, result FROM side_readings) d
  JOIN cat c ON c.source = 'side' AND c.line = d.pl_desc AND c.tag_id = d.var_id
  WHERE d.pl_desc = 'CV1' AND c.name IN ('Glue Solids', 'Anilox Nip OS', 'Anilox Nip Center', 'Anilox Nip DS',
                                         'Marrying Nip Avg', 'Pressure Nip Avg', 'Applicator Gap Avg')
), v AS (
  SELECT site, ts, name, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS x
  FROM s WHERE ts IS NOT NULL
)
SELECT site, ts,
  avg(x) FILTER (WHERE name = 'Glue Solids') AS glue_solids, avg(x) FILTER (WHERE name = 'Anilox Nip OS') AS anilox_nip_os,
  avg(x) FILTER (WHERE name = 'Anilox Nip Center') AS anilox_nip_center, avg(x) FILTER (WHERE name = 'Anilox Nip DS') AS anilox_nip_ds,
  avg(x) FILTER (WHERE name = 'Marrying Nip Avg') AS marrying_nip_avg, avg(x) FILTER (WHERE name = 'Pressure Nip Avg') AS pressure_nip_avg,
  avg(x) FILTER (WHERE name = 'Applicator Gap Avg') AS applicator_gap_avg
FROM v GROUP BY site, ts
