WITH tok AS (SELECT CAST(timezone('UTC', f.written_at) AS DATE) AS day, unnest(regexp_extract_all(l.text, '[^ \t\n\r\f]+')) AS token
             FROM number_lines l JOIN corpus_files f USING (file_id) WHERE f.written_at IS NOT NULL),
reals AS (SELECT day, try_cast(token AS DOUBLE) AS x FROM tok
          WHERE regexp_full_match(token, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(token AS DOUBLE))),
sizes AS (SELECT day, count(*) AS size FROM reals GROUP BY day),
pairs AS (SELECT day, size, lag(day) OVER (ORDER BY day) AS previous_day, lag(size) OVER (ORDER BY day) AS previous_size FROM sizes),
both_days AS (SELECT p.day, x, 1 AS own, 0 AS other FROM pairs p JOIN reals r ON r.day = p.day WHERE previous_day IS NOT NULL
              UNION ALL SELECT p.day, x, 0, 1 FROM pairs p JOIN reals r ON r.day = p.previous_day),
summed AS (SELECT day, sum(own) OVER upto AS own, sum(other) OVER upto AS other FROM both_days
           WINDOW upto AS (PARTITION BY day ORDER BY x))
SELECT day, previous_day, max(abs(own::DOUBLE / size - other::DOUBLE / previous_size)) AS distance
FROM summed JOIN pairs USING (day) GROUP BY day, previous_day
