-- One typed row per parseable day of the uploaded humidity table.
SELECT DISTINCT CAST(trim(Date) AS DATE) AS day,
  CASE WHEN regexp_full_match(trim(Max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Max) AS DOUBLE) END AS max_rh,
  CASE WHEN regexp_full_match(trim(Avg), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Avg) AS DOUBLE) END AS avg_rh,
  CASE WHEN regexp_full_match(trim(Min), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Min) AS DOUBLE) END AS min_rh
FROM daily_weather
WHERE regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim(Date) AS DATE) IS NOT NULL
