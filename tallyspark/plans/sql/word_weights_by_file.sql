WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines),
counts AS (SELECT file_id, token, count(*) AS freq FROM tok GROUP BY file_id, token),
spread AS (SELECT token, count(*) AS n_files FROM counts GROUP BY token)
SELECT file_id, token, freq, n_files,
       freq * ln((SELECT count(DISTINCT file_id) FROM tok) / n_files) AS weight
FROM counts JOIN spread USING (token)
