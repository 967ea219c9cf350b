-- Historian samples with NaN made null and exact copies removed.
SELECT DISTINCT ts, site, tag_name, CASE WHEN isnan(value_double) THEN NULL ELSE value_double END AS value FROM historian
