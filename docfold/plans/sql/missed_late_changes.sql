-- Changes that landed after the movies cursor had passed their version time.
WITH cur AS (
  SELECT coalesce(max(CASE WHEN updated_at IS NOT NULL THEN updated_at END), TIMESTAMP '1970-01-01 00:00:00') AS t,
         max(CASE WHEN updated_at IS NOT NULL THEN id END) AS k
  FROM sync_cursors WHERE pipeline = 'movies'
), ch AS (SELECT DISTINCT change_id, id, updated_at, arrived_at FROM filmwork_changes)
SELECT ch.change_id, ch.id, ch.updated_at, ch.arrived_at,
       CAST(floor(epoch_us(ch.arrived_at - ch.updated_at) / 1000000.0) AS BIGINT) AS lag_seconds
FROM ch, cur
WHERE ch.arrived_at > cur.t
  AND (ch.updated_at < cur.t OR (ch.updated_at = cur.t AND (cur.k IS NULL OR ch.id <= cur.k)))
