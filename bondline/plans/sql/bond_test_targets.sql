-- One bond-strength target and spread per tested bucket and complete protocol.
WITH cat AS (
  SELECT line, CAST(tag AS BIGINT) AS var_id, min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name
  FROM tag_catalogue WHERE source = 'lab' AND regexp_full_match(tag, '[0-9]+')
  GROUP BY line, tag HAVING count(DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g')) = 1
), r AS (
  SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result FROM lab_readings
  WHERE pl_desc = 'CV1' AND result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00'
), v AS (
  SELECT r.site, make_timestamp((epoch_us(result_on) // 900000000) * 900000000) AS bucket, cat.name,
         regexp_replace(result, '^\s+|\s+$', '', 'g') AS t
  FROM r JOIN cat ON cat.line = r.pl_desc AND cat.var_id = r.var_id
), m AS (
  SELECT site, bucket, name, avg(TRY_CAST(t AS DOUBLE)) AS x FROM v
  WHERE regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') GROUP BY ALL
), w AS (
  SELECT site, bucket,
    max(x) FILTER (WHERE name = 'Bond Test Average') AS avg_,
    max(x) FILTER (WHERE name = 'Bond Sheet 1') AS s1, max(x) FILTER (WHERE name = 'Bond Sheet 2') AS s2,
    max(x) FILTER (WHERE name = 'Bond Sheet 3') AS s3, max(x) FILTER (WHERE name = 'Bond Sheet 4') AS s4,
    max(x) FILTER (WHERE name = 'Pos A Bond Average') AS pa, max(x) FILTER (WHERE name = 'Pos B Bond Average') AS pb,
    max(x) FILTER (WHERE name = 'Pos C Bond Average') AS pc
  FROM m GROUP BY ALL
)
SELECT site, bucket, 'old' AS protocol, avg_ AS target,
       sqrt(((s1 - (s1+s2+s3+s4)/4)^2 + (s2 - (s1+s2+s3+s4)/4)^2 + (s3 - (s1+s2+s3+s4)/4)^2 + (s4 - (s1+s2+s3+s4)/4)^2) / 3) AS target_stddev
FROM w WHERE avg_ IS NOT NULL AND s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL
UNION ALL
SELECT site, bucket, 'new', least(pa, pb, pc),
       sqrt(((pa - (pa+pb+pc)/3)^2 + (pb - (pa+pb+pc)/3)^2 + (pc - (pa+pb+pc)/3)^2) / 2)
FROM w WHERE pa IS NOT NULL AND pb IS NOT NULL AND pc IS NOT NULL
