WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token
             FROM (SELECT DISTINCT file_id, "offset", text FROM word_lines)),
counts AS (SELECT file_id, token, count(*) AS freq FROM tok WHERE token IN (SELECT term FROM search_terms) GROUP BY file_id, token),
moments AS (SELECT DISTINCT asked_at FROM search_terms),
current AS (SELECT asked_at, file_id FROM moments JOIN corpus_files ON arrived_at <= asked_at
            QUALIFY row_number() OVER (PARTITION BY asked_at, path ORDER BY arrived_at DESC, file_id DESC) = 1)
SELECT term_id, term, asked_at, sum(freq)::BIGINT AS freq
FROM search_terms JOIN current USING (asked_at) JOIN counts USING (file_id) WHERE term = token
GROUP BY term_id, term, asked_at
