WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines)
SELECT token, count(*) AS freq FROM tok WHERE token = 'the' GROUP BY token
