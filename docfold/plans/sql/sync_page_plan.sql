-- Every backlog cut into pages of 500 (movies, genre) or 2000 (person), with the cursor after each page.
WITH cur AS (
  SELECT p.pipeline,
         CASE WHEN c.updated_at IS NOT NULL THEN c.updated_at ELSE TIMESTAMP '1970-01-01 00:00:00' END AS t,
         CASE WHEN c.updated_at IS NOT NULL THEN c.id END AS k
  FROM (VALUES ('movies'), ('genre'), ('person')) p(pipeline) LEFT JOIN sync_cursors c ON c.pipeline = p.pipeline
), roots AS (
  SELECT 'movies' AS pipeline, id, updated_at FROM filmwork
  UNION ALL SELECT 'genre', id, updated_at FROM genre
  UNION ALL SELECT 'person', id, updated_at FROM person
), ch AS (
  SELECT r.pipeline, r.id, r.updated_at FROM roots r JOIN cur ON cur.pipeline = r.pipeline
  WHERE r.updated_at IS NOT NULL AND (r.updated_at > cur.t OR (cur.k IS NOT NULL AND r.updated_at = cur.t AND r.id > cur.k))
), ranked AS (
  SELECT *, CAST(ceil(row_number() OVER (PARTITION BY pipeline ORDER BY updated_at, id)
         / CASE WHEN pipeline = 'person' THEN 2000.0 ELSE 500.0 END) AS INTEGER) AS page
  FROM ch
), ends AS (
  SELECT pipeline, page, arg_max(updated_at, (updated_at, id)) AS t, arg_max(id, (updated_at, id)) AS k
  FROM ranked GROUP BY pipeline, page
)
SELECT r.pipeline, r.id, r.updated_at, r.page, e.t AS page_cursor_updated_at, e.k AS page_cursor_id
FROM ranked r JOIN ends e USING (pipeline, page)
