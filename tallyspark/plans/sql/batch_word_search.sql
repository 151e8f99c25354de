WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token FROM word_lines),
terms AS (SELECT DISTINCT term FROM search_terms WHERE term IS NOT NULL)
SELECT term, count(*) AS freq FROM tok JOIN terms ON tok.token = terms.term GROUP BY term
