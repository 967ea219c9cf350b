-- One trimmed name per (line, source, tag); keys with two different trimmed names are rejected.
SELECT line, source, tag,
       CASE WHEN regexp_full_match(tag, '[0-9]+') THEN CAST(tag AS BIGINT) END AS tag_id,
       min(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name
FROM tag_catalogue
GROUP BY line, source, tag
HAVING count(DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g')) = 1
