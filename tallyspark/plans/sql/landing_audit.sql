WITH stored AS (SELECT 'words' AS kind, file_id, "offset" FROM word_lines
                UNION ALL SELECT 'numbers', file_id, "offset" FROM number_lines
                UNION ALL SELECT 'counts', file_id, "offset" FROM count_lines),
ids AS (SELECT file_id FROM corpus_files UNION SELECT file_id FROM stored)
SELECT file_id, file_id IN (SELECT file_id FROM corpus_files) AS listed,
       count(kind) AS n_rows, count(DISTINCT (kind, "offset")) FILTER (kind IS NOT NULL) AS n_lines
FROM ids LEFT JOIN stored USING (file_id) GROUP BY file_id
