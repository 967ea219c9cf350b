-- Mean of numeric readings per site, line, tag and floored bucket (distinct reading ids).
WITH r AS (
  SELECT DISTINCT reading_id, site, pl_desc, var_id, result_on, result FROM process_readings
  WHERE result_on >= TIMESTAMP '2022-01-01 00:00:00' AND result_on < TIMESTAMP '2023-07-20 00:15:00'
), v AS (
  SELECT site, pl_desc, var_id, make_timestamp((epoch_us(result_on) // 900000000) * 900000000) AS bucket,
         regexp_replace(result, '^\s+|\s+$', '', 'g') AS t FROM r
)
SELECT site, pl_desc, var_id, bucket,
       count(*) FILTER (WHERE regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AS n_numeric,
       avg(TRY_CAST(t AS DOUBLE)) FILTER (WHERE regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')) AS avg_value
FROM v GROUP BY ALL
