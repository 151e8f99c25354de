WITH tok AS (SELECT file_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines),
wc AS (SELECT file_id, token, count(*) AS freq FROM tok GROUP BY file_id, token),
ranked AS (SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY freq DESC, token) AS INTEGER) AS rank,
                  token, freq FROM wc)
SELECT file_id, rank, token, freq FROM ranked WHERE rank <= 10
