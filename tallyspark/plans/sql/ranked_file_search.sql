WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines),
counts AS (SELECT file_id, token, count(*) AS f FROM tok GROUP BY file_id, token),
files AS (SELECT file_id, count(*) AS l FROM tok GROUP BY file_id),
corpus AS (SELECT count(*) AS n_files, avg(l) AS mean FROM files),
spread AS (SELECT token, count(*) AS n FROM counts GROUP BY token),
asked AS (SELECT DISTINCT regexp_extract_all(term, '[^ \t\n\r\f]+') AS words FROM search_terms),
phrases AS (SELECT DISTINCT array_to_string(words, ' ') AS phrase, unnest(words) AS token FROM asked WHERE len(words) > 0),
scores AS (
  SELECT phrase, file_id,
         sum(ln(1 + (n_files - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE)) * 2.2::DOUBLE * f / (f + 0.3::DOUBLE + 0.9::DOUBLE * l / mean)) AS score
  FROM phrases JOIN counts USING (token) JOIN spread USING (token) JOIN files USING (file_id), corpus
  GROUP BY phrase, file_id)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, file_id)::INTEGER AS place, file_id, score
FROM scores QUALIFY place <= 10
