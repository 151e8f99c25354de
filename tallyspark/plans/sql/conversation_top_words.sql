WITH tok AS (SELECT role, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM conversations),
wc AS (SELECT role, token, count(*) AS freq FROM tok GROUP BY role, token),
ranked AS (SELECT role, CAST(row_number() OVER (PARTITION BY role ORDER BY freq DESC, token) AS INTEGER) AS rank,
                  token, freq FROM wc)
SELECT role, rank, token, freq FROM ranked WHERE rank <= 10
