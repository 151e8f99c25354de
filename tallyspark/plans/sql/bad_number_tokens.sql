WITH arr AS (SELECT file_id, "offset", regexp_extract_all(text, '[^ \t\n\r\f]+') AS a FROM number_lines),
tok AS (SELECT file_id, "offset", unnest(range(1, len(a) + 1))::INTEGER AS pos, unnest(a) AS token FROM arr)
SELECT file_id, "offset", pos, token FROM tok
WHERE NOT (regexp_full_match(token, '[+-]?[0-9]+') AND try_cast(token AS BIGINT) IS NOT NULL)
