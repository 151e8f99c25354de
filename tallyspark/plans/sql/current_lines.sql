WITH stored AS (SELECT 'words' AS kind, file_id, "offset", text FROM word_lines
                UNION SELECT 'numbers', file_id, "offset", text FROM number_lines
                UNION SELECT 'counts', file_id, "offset", line FROM count_lines),
newest AS (SELECT DISTINCT ON (path) path, file_id FROM corpus_files ORDER BY path, arrived_at DESC, file_id DESC)
SELECT kind, path, "offset", file_id, text FROM stored JOIN newest USING (file_id)
