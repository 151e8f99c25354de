WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents),
wc AS (SELECT token, count(*) AS freq FROM tok GROUP BY token)
SELECT row_number() OVER (ORDER BY token) AS ordinal, token, freq FROM wc
