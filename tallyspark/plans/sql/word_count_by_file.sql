WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines)
SELECT file_id, token, count(*) AS freq FROM tok GROUP BY file_id, token
