WITH l AS (SELECT file_id, "offset", line, regexp_replace(line, '\r$', '') AS s FROM count_lines),
v AS (SELECT file_id, "offset", line,
             CASE WHEN strpos(s, chr(9)) > 0 THEN substr(s, strpos(s, chr(9)) + 1) ELSE '' END AS value FROM l)
SELECT file_id, "offset", line FROM v
WHERE line IS NULL OR NOT (regexp_full_match(value, '[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL)
