-- Pages of a timestamp-only strict cursor that leave films of the page's last timestamp behind.
WITH RECURSIVE ts AS (
  SELECT updated_at, count(*) AS c FROM filmwork WHERE updated_at IS NOT NULL GROUP BY updated_at
), s AS (
  SELECT updated_at, sum(c) OVER (ORDER BY updated_at) AS s FROM ts
), pages(page, cursor_s, end_t, end_s) AS (
  SELECT 0, 0::BIGINT, TIMESTAMP '1970-01-01 00:00:00', 0::BIGINT
  UNION ALL
  SELECT p.page + 1, p.end_s,
         (SELECT min(updated_at) FROM s WHERE s.s >= p.end_s + 500),
         (SELECT min(s.s) FROM s WHERE s.s >= p.end_s + 500)
  FROM pages p
  WHERE p.end_s IS NOT NULL AND (SELECT min(s.s) FROM s WHERE s.s >= p.end_s + 500) IS NOT NULL
)
SELECT CAST(page AS INTEGER) AS page, end_t AS cursor_updated_at, CAST(end_s - cursor_s - 500 AS BIGINT) AS lost
FROM pages WHERE page > 0 AND end_s - cursor_s - 500 > 0
