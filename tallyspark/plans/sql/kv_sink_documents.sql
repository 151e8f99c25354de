WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents)
SELECT token || chr(9) || CAST(count(*) AS VARCHAR) AS text FROM tok GROUP BY token
