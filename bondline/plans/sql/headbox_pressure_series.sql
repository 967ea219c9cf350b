-- The PM3 headbox pressure historian series in the window, NaN made null, copies kept.
SELECT site, ts AS result_on, CASE WHEN isnan(value_double) THEN NULL ELSE value_double END AS value
FROM historian
WHERE tag_name = 'PM3.HBX_PRS.PV'
  AND ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts < TIMESTAMP '2023-07-20 00:15:00'
