-- The film table after merging the change feed, newest version winning.
WITH c AS (SELECT DISTINCT change_id, id, title, description, rating, updated_at FROM filmwork_changes),
cand AS (
  SELECT id, title, description, rating, updated_at, false AS from_change, CAST(NULL AS BIGINT) AS change_id FROM filmwork
  UNION ALL
  SELECT id, title, description, rating, updated_at, true, change_id FROM c
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, from_change DESC,
                                                     change_id DESC NULLS LAST) AS rn
  FROM cand
)
SELECT id, title, description, rating, updated_at, from_change FROM ranked WHERE rn = 1
