WITH arr AS (SELECT regexp_extract_all(text, '[^ \t\n\r\f]+') AS a FROM word_lines),
pairs AS (SELECT unnest(a[:-2]) AS word, unnest(a[2:]) AS next_word FROM arr WHERE len(a) >= 2)
SELECT word, next_word, count(*) AS freq FROM pairs GROUP BY word, next_word
