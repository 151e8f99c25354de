WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM number_lines),
reals AS (SELECT try_cast(token AS DOUBLE) AS x FROM tok
          WHERE regexp_full_match(token, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(token AS DOUBLE))),
placed AS (SELECT x, row_number() OVER (ORDER BY x) AS place, count(*) OVER () AS n FROM reals)
SELECT p::INTEGER AS percentile, x
FROM placed JOIN (SELECT unnest([1, 5, 25, 50, 75, 95, 99]) AS p) ON place = (p * n + 99) // 100
