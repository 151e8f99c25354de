WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines)
SELECT count(DISTINCT token) AS uniques FROM tok
