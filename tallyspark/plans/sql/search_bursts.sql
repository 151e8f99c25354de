WITH asked AS (SELECT array_to_string(regexp_extract_all(term, '[^ \t\n\r\f]+'), ' ') AS phrase, asked_at FROM search_terms),
gaps AS (SELECT phrase, asked_at, asked_at - lag(asked_at) OVER (PARTITION BY phrase ORDER BY asked_at) AS gap
         FROM asked WHERE phrase <> ''),
numbered AS (SELECT phrase, asked_at, sum(CASE WHEN gap < INTERVAL 24 HOURS THEN 0 ELSE 1 END)
                    OVER (PARTITION BY phrase ORDER BY asked_at) AS burst FROM gaps)
SELECT phrase, min(asked_at) AS started_at, max(asked_at) AS ended_at, count(*) AS n_searches FROM numbered GROUP BY phrase, burst
