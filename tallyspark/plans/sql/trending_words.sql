WITH tok AS (SELECT date_trunc('hour', f.written_at) AS written, unnest(regexp_extract_all(w.text, '[^ \t\n\r\f]+')) AS token
             FROM word_lines w JOIN corpus_files f USING (file_id) WHERE f.written_at IS NOT NULL),
hourly AS (SELECT written, token, count(*) AS freq FROM tok GROUP BY written, token),
seen AS (SELECT written + later * INTERVAL 1 HOUR AS hour, token, freq, later FROM hourly, generate_series(1, 48) AS s(later)),
counts AS (SELECT hour, token, sum(CASE WHEN later <= 24 THEN freq ELSE 0 END)::BIGINT AS n,
                  sum(CASE WHEN later > 24 THEN freq ELSE 0 END)::BIGINT AS b FROM seen GROUP BY hour, token),
shares AS (SELECT *, sum(n) OVER (PARTITION BY hour)::DOUBLE AS all_n, sum(b) OVER (PARTITION BY hour)::DOUBLE AS all_b FROM counts),
scored AS (SELECT hour, token, n, b, all_n * (n + b) / (all_n + all_b) AS e FROM shares WHERE n * all_b > b * all_n)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY (n - e) * (n - e) / e DESC, token)::INTEGER AS place,
       token, n, b, (n - e) * (n - e) / e AS score
FROM scored QUALIFY place <= 10
