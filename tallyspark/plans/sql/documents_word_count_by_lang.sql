WITH tok AS (SELECT lang, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents)
SELECT lang, token, count(*) AS freq FROM tok GROUP BY lang, token
