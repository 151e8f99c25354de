WITH newest AS (SELECT DISTINCT ON (path) file_id, CAST(timezone('UTC', written_at) AS DATE) AS day
                FROM corpus_files ORDER BY path, arrived_at DESC, file_id DESC),
words AS (SELECT day, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token
          FROM (SELECT DISTINCT file_id, "offset", text FROM word_lines) JOIN newest USING (file_id)),
top AS (SELECT day, token, count(*) AS freq FROM words GROUP BY day, token
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, token) = 1),
numbers AS (SELECT day, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token
            FROM (SELECT DISTINCT file_id, "offset", text FROM number_lines) JOIN newest USING (file_id)),
integers AS (SELECT day, try_cast(token AS BIGINT) AS n FROM numbers
             WHERE regexp_full_match(token, '[+-]?[0-9]+') AND try_cast(token AS BIGINT) IS NOT NULL),
totals AS (SELECT day, max(n) AS largest, sum(n)::DOUBLE / count(*) AS average, count(DISTINCT n) AS uniques,
                  count(DISTINCT n) FILTER (n % 2 = 0) AS n_even, count(DISTINCT n) FILTER (n % 2 <> 0) AS n_odd
           FROM integers GROUP BY day)
SELECT coalesce(top.day, totals.day) AS day, token AS top_word, freq AS top_freq, largest, average,
       coalesce(uniques, 0) AS uniques, coalesce(n_even, 0) AS n_even, coalesce(n_odd, 0) AS n_odd
FROM top FULL JOIN totals ON top.day IS NOT DISTINCT FROM totals.day
