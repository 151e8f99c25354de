WITH l AS (SELECT file_id, "offset", regexp_replace(line, '\r$', '') AS s FROM count_lines WHERE line IS NOT NULL)
SELECT file_id, "offset",
       CASE WHEN strpos(s, chr(9)) > 0 THEN substr(s, 1, strpos(s, chr(9)) - 1) ELSE s END AS key,
       CASE WHEN strpos(s, chr(9)) > 0 THEN substr(s, strpos(s, chr(9)) + 1) ELSE '' END AS value
FROM l
