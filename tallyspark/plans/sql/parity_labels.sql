WITH arr AS (SELECT file_id, "offset", regexp_extract_all(text, '[^ \t\n\r\f]+') AS a FROM number_lines),
tok AS (SELECT file_id, "offset", unnest(range(1, len(a) + 1))::INTEGER AS pos, unnest(a) AS token FROM arr),
ints AS (SELECT file_id, "offset", pos, try_cast(token AS BIGINT) AS n FROM tok
         WHERE regexp_full_match(token, '[+-]?[0-9]+') AND try_cast(token AS BIGINT) IS NOT NULL)
SELECT file_id, "offset", pos, n, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS parity FROM ints
