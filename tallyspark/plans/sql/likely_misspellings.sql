WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines),
words AS (SELECT token, count(*) AS freq FROM tok
          WHERE length(token) >= 4 AND regexp_full_match(token, '\p{L}+') GROUP BY token),
cut AS (SELECT token, freq, i, left(token, i - 1) || substring(token, i + 1) AS rest
        FROM (SELECT token, freq, unnest(generate_series(1, length(token))) AS i FROM words)),
near AS (
  SELECT a.token, a.freq, b.token AS meant, b.freq AS meant_freq FROM cut a JOIN cut b ON a.rest = b.rest AND a.i = b.i AND a.token <> b.token
  UNION SELECT a.token, a.freq, b.token, b.freq FROM cut a JOIN words b ON a.rest = b.token
  UNION SELECT b.token, b.freq, a.token, a.freq FROM cut a JOIN words b ON a.rest = b.token)
SELECT token, freq, meant, meant_freq FROM near
WHERE meant_freq >= 100 * freq AND lower(token) <> lower(meant)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY meant_freq DESC, meant) = 1
