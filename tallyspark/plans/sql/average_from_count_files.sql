WITH l AS (SELECT file_id, "offset", regexp_replace(line, '\r$', '') AS s FROM count_lines WHERE line IS NOT NULL),
kv AS (SELECT file_id, "offset",
         CASE WHEN strpos(s, chr(9)) > 0 THEN substr(s, 1, strpos(s, chr(9)) - 1) ELSE s END AS key,
         CASE WHEN strpos(s, chr(9)) > 0 THEN substr(s, strpos(s, chr(9)) + 1) ELSE '' END AS value FROM l),
pairs AS (SELECT file_id, "offset", key, value, try_cast(value AS BIGINT) AS cnt FROM kv
          WHERE regexp_full_match(value, '[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL),
real_pairs AS (SELECT key, try_cast(key AS DOUBLE) AS x, cnt FROM pairs
          WHERE regexp_full_match(key, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(key AS DOUBLE)))
SELECT sum(x * cnt) / nullif(CAST(sum(cnt) AS DOUBLE), 0) AS average FROM real_pairs
