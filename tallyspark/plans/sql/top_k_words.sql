WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines),
wc AS (SELECT token, count(*) AS freq FROM tok GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, token) AS INTEGER) AS rank, token, freq
FROM wc ORDER BY freq DESC, token LIMIT 100
