-- One point per development row: storage time, its stand-in contribution and the unrefined share.
WITH a AS ({linear_attribution_rows})
SELECT site, bucket,
  max(value) FILTER (WHERE feature = 'storage_minutes') AS storage_minutes,
  max(contribution) FILTER (WHERE feature = 'storage_minutes') AS storage_contribution,
  max(value) FILTER (WHERE feature = 'pct_unrefined') AS pct_unrefined
FROM a GROUP BY site, bucket
