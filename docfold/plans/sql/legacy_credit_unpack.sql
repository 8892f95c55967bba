-- The legacy packed credit strings parsed back into (person_id, name) per piece.
WITH c AS (
  SELECT pf.filmwork_id, pf.role, p.id AS pid, p.full_name AS name
  FROM person_filmwork pf JOIN person p ON p.id = pf.person_id JOIN filmwork f ON f.id = pf.filmwork_id
  WHERE pf.role IN ('actor', 'writer')
), packed AS (
  SELECT filmwork_id AS id, CASE role WHEN 'actor' THEN 'actors' ELSE 'writers' END AS path,
         string_agg(pid || ',' || coalesce(name, ''), '|' ORDER BY name NULLS FIRST, pid) AS s
  FROM c GROUP BY filmwork_id, role
), pieces AS (
  SELECT id, path, i - 1 AS ordinal, string_split(s, '|')[i] AS piece
  FROM packed, range(1, len(string_split(s, '|')) + 1) t(i)
)
SELECT id, path, CAST(ordinal AS INTEGER) AS ordinal, string_split(piece, ',')[1] AS person_id,
       CASE WHEN len(string_split(piece, ',')) >= 2 THEN string_split(piece, ',')[2] END AS name
FROM pieces
