-- Films with a genre or credited person edited after the film.
WITH child AS (
  SELECT gf.filmwork_id, g.updated_at FROM genre_filmwork gf JOIN genre g ON g.id = gf.genre_id
  UNION ALL
  SELECT pf.filmwork_id, p.updated_at FROM person_filmwork pf JOIN person p ON p.id = pf.person_id
  WHERE pf.role IN ('actor', 'director', 'writer')
), m AS (SELECT filmwork_id, max(updated_at) AS child_updated_at FROM child GROUP BY filmwork_id)
SELECT f.id, f.updated_at, m.child_updated_at
FROM filmwork f JOIN m ON m.filmwork_id = f.id
WHERE f.updated_at IS NOT NULL AND m.child_updated_at > f.updated_at
