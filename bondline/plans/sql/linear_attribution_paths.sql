-- Per row, stand-in contributions from largest to smallest magnitude with the running total from base 0.
WITH a AS ({linear_attribution_rows})
SELECT site, bucket, CAST(row_number() OVER w AS INTEGER) AS step, feature, contribution,
       sum(contribution) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM a WINDOW w AS (PARTITION BY site, bucket ORDER BY abs(contribution) DESC, feature)
