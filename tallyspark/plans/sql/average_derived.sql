WITH tok AS (
  SELECT CAST(l_partkey - 100 AS VARCHAR) AS token FROM lineitem WHERE l_partkey IS NOT NULL
  UNION ALL
  SELECT CASE WHEN length(CAST(l_linenumber AS VARCHAR)) >= 3 THEN CAST(l_linenumber AS VARCHAR)
              ELSE lpad(CAST(l_linenumber AS VARCHAR), 3, '0') END FROM lineitem WHERE l_linenumber IS NOT NULL),
nums AS (SELECT token, CAST(token AS BIGINT) AS n FROM tok)
SELECT CAST(sum(n) AS DOUBLE) / count(*) AS average FROM nums
