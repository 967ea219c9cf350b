-- Average emboss per split and Monday-start week after 2022-07-01.
SELECT split, CAST(date_trunc('week', bucket) AS DATE) AS week, count(*) AS rows,
  avg(average_emboss) AS mean_value, min(average_emboss) AS min_value, max(average_emboss) AS max_value
FROM ({bond_features_per_test}) WHERE bucket > TIMESTAMP '2022-07-01 00:00:00'
GROUP BY ALL
