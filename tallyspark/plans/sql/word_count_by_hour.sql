WITH tok AS (
  SELECT date_trunc('hour', f.written_at) AS hour,
         unnest(regexp_extract_all(w.text, '[^ \t\n\r\f]+')) AS token
  FROM word_lines w LEFT JOIN corpus_files f ON w.file_id = f.file_id)
SELECT hour, token, count(*) AS freq FROM tok GROUP BY hour, token
