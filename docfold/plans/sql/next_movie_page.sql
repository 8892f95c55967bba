-- The 500 oldest changed films after the movies cursor.
WITH cur AS (
  SELECT coalesce(max(CASE WHEN updated_at IS NOT NULL THEN updated_at END), TIMESTAMP '1970-01-01 00:00:00') AS t,
         max(CASE WHEN updated_at IS NOT NULL THEN id END) AS k
  FROM sync_cursors WHERE pipeline = 'movies'
), ch AS (
  SELECT f.id, f.updated_at FROM filmwork f, cur
  WHERE f.updated_at IS NOT NULL AND (f.updated_at > cur.t OR (cur.k IS NOT NULL AND f.updated_at = cur.t AND f.id > cur.k))
)
SELECT id, updated_at, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id, updated_at, row_number() OVER (ORDER BY updated_at, id) AS rank FROM ch
) WHERE rank <= 500
