-- Roots changed since their pipeline's cursor, compared on (updated_at, id).
WITH cur AS (
  SELECT p.pipeline,
         CASE WHEN c.updated_at IS NOT NULL THEN c.updated_at ELSE TIMESTAMP '1970-01-01 00:00:00' END AS t,
         CASE WHEN c.updated_at IS NOT NULL THEN c.id END AS k
  FROM (VALUES ('movies'), ('genre'), ('person')) p(pipeline) LEFT JOIN sync_cursors c ON c.pipeline = p.pipeline
), roots AS (
  SELECT 'movies' AS pipeline, id, updated_at FROM filmwork
  UNION ALL SELECT 'genre', id, updated_at FROM genre
  UNION ALL SELECT 'person', id, updated_at FROM person
)
SELECT r.pipeline, r.id, r.updated_at
FROM roots r JOIN cur ON cur.pipeline = r.pipeline
WHERE r.updated_at IS NOT NULL
  AND (r.updated_at > cur.t OR (cur.k IS NOT NULL AND r.updated_at = cur.t AND r.id > cur.k))
