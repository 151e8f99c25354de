WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM number_lines),
reals AS (SELECT file_id, token, try_cast(token AS DOUBLE) AS x FROM tok
          WHERE regexp_full_match(token, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(token AS DOUBLE)))
SELECT file_id, avg(x) AS average FROM reals GROUP BY file_id
