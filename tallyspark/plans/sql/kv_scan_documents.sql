WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM documents)
SELECT token AS key, CAST(count(*) AS VARCHAR) AS value FROM tok GROUP BY token
