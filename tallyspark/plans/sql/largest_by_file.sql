WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM number_lines),
ints AS (SELECT file_id, token, try_cast(token AS BIGINT) AS n FROM tok
         WHERE regexp_full_match(token, '[+-]?[0-9]+') AND try_cast(token AS BIGINT) IS NOT NULL)
SELECT file_id, max(n) AS largest FROM ints GROUP BY file_id
