WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines)
SELECT file_id, count(*) AS freq FROM tok WHERE token = 'the' GROUP BY file_id
