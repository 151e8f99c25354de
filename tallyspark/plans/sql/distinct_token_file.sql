WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM number_lines)
SELECT DISTINCT token FROM tok
