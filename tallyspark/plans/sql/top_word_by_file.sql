WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines),
wc AS (SELECT file_id, token, count(*) AS freq FROM tok GROUP BY file_id, token)
SELECT file_id, token, freq FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY freq DESC, token) AS r FROM wc)
WHERE r = 1
