SELECT path, count(*) AS n_deliveries, list(file_id ORDER BY file_id) AS file_ids
FROM corpus_files GROUP BY path HAVING count(*) >= 2
