-- The newest version of every film in the change feed.
WITH c AS (SELECT DISTINCT change_id, id, title, description, rating, updated_at, arrived_at FROM filmwork_changes)
SELECT id, change_id, title, description, rating, updated_at, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) AS rn FROM c
) WHERE rn = 1
