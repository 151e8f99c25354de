WITH landed AS (
  SELECT file_id, written_at, arrived_at FROM corpus_files
  WHERE written_at IS NOT NULL AND file_id IN (SELECT DISTINCT file_id FROM word_lines)),
marks AS (
  SELECT a.file_id, a.written_at, a.arrived_at,
         (SELECT max(b.written_at) FROM landed b WHERE b.arrived_at < a.arrived_at) - INTERVAL 2 HOUR AS watermark
  FROM landed a),
flagged AS (
  SELECT *, coalesce(date_trunc('hour', written_at) + INTERVAL 1 HOUR <= watermark, false) AS late FROM marks),
tok AS (
  SELECT date_trunc('hour', f.written_at) AS window_start,
         unnest(regexp_extract_all(w.text, '[^ \t\n\r\f]+')) AS token
  FROM word_lines w JOIN flagged f ON w.file_id = f.file_id WHERE NOT f.late)
SELECT window_start, token, count(*) AS freq FROM tok GROUP BY window_start, token
