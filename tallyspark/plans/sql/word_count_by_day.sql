WITH tok AS (
  SELECT CAST(timezone('UTC', f.written_at) AS DATE) AS day,
         unnest(regexp_extract_all(w.text, '[^ \t\n\r\f]+')) AS token
  FROM word_lines w LEFT JOIN corpus_files f ON w.file_id = f.file_id)
SELECT day, token, count(*) AS freq FROM tok GROUP BY day, token
