-- Minutes since the last passed glue-reservoir check, for grid buckets that have one before them.
SELECT site, bucket, minutes_since_clean AS minutes
FROM ({converting_line_grid_state}) WHERE minutes_since_clean IS NOT NULL
