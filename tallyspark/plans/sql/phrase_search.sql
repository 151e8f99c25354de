WITH asked AS (SELECT DISTINCT regexp_extract_all(term, '[^ \t\n\r\f]+') AS w FROM search_terms),
phrases AS (SELECT array_to_string(w, ' ') AS phrase, len(w) AS n FROM asked WHERE len(w) > 0),
arr AS (SELECT regexp_extract_all(text, '[^ \t\n\r\f]+') AS a FROM word_lines),
runs AS (SELECT n, unnest(list_transform(range(1, len(a) - n + 2), lambda i: array_to_string(a[i:i + n - 1], ' '))) AS phrase
         FROM arr, (SELECT DISTINCT n FROM phrases))
SELECT phrase, count(*) AS freq FROM runs JOIN phrases USING (phrase, n) GROUP BY phrase
