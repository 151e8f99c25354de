WITH parts AS (
  SELECT file_id, "offset", text,
         string_split_regex(text, '\r\n|\r|\n') AS p
  FROM word_lines WHERE text IS NOT NULL),
trimmed AS (
  SELECT file_id, "offset",
         CASE WHEN regexp_matches(text, '[\r\n]$') THEN p[1:len(p) - 1] ELSE p END AS p
  FROM parts)
SELECT file_id, "offset", unnest(range(1, len(p) + 1))::INTEGER AS piece, unnest(p) AS line FROM trimmed
