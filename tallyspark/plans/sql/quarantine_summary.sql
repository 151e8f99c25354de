WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM number_lines),
faults AS (SELECT file_id, CASE
    WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN if(try_cast(token AS BIGINT) IS NULL, 'too large', NULL)
    WHEN regexp_full_match(token, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN 'decimal'
    WHEN regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+') THEN 'exponent'
    ELSE 'junk' END AS kind FROM tok)
SELECT file_id, kind, count(*) AS n_tokens FROM faults WHERE kind IS NOT NULL GROUP BY file_id, kind
