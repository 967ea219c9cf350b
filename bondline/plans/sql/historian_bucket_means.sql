-- Mean of each historian series per site and floored bucket; exact copies once, NaN and null ignored.
WITH h AS (
  SELECT DISTINCT ts, site, tag_name, value_double FROM historian
  WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts < TIMESTAMP '2023-07-20 00:15:00'
)
SELECT site, tag_name, make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS bucket,
       count(*) FILTER (WHERE value_double IS NOT NULL AND NOT isnan(value_double)) AS n,
       avg(value_double) FILTER (WHERE value_double IS NOT NULL AND NOT isnan(value_double)) AS avg_value
FROM h GROUP BY ALL
