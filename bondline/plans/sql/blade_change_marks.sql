-- Parsed cleaning and creper blade change readings of the paper machines.
WITH cat AS ({catalogue_dimension})
SELECT s.site, s.pl_desc AS machine, c.name,
       CASE WHEN regexp_full_match(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)')
            THEN TRY_CAST(replace(regexp_replace(s.result_on, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
FROM side_readings s JOIN cat c ON c.source = 'side' AND c.line = s.pl_desc AND c.tag_id = s.var_id
WHERE s.pl_desc IN ('PM1', 'PM2', 'PM3', 'PM4', 'PM5') AND c.name IN ('Creper Blade Change', 'Cleaning Blade Change')
