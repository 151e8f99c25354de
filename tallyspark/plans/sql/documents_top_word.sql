WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents)
SELECT token, count(*) AS freq FROM tok GROUP BY token ORDER BY freq DESC, token LIMIT 1
