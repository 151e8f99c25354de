WITH stored AS (SELECT file_id, "offset", text FROM word_lines
                UNION SELECT file_id, "offset", text FROM number_lines
                UNION SELECT file_id, "offset", line FROM count_lines),
paths AS (SELECT path, count(DISTINCT file_id) AS deliveries FROM corpus_files GROUP BY path HAVING count(*) >= 2),
held AS (SELECT path, "offset", text, count(*) AS holders
         FROM stored JOIN (SELECT DISTINCT path, file_id FROM corpus_files) USING (file_id) GROUP BY path, "offset", text)
SELECT path, count(holders) AS n_lines, count(*) FILTER (holders = deliveries) AS n_shared
FROM paths LEFT JOIN held USING (path) GROUP BY path
