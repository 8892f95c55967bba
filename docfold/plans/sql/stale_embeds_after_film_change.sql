-- Genres and people embedding a film edited after the root.
WITH gm AS (
  SELECT gf.genre_id, max(f.updated_at) AS m FROM genre_filmwork gf JOIN filmwork f ON f.id = gf.filmwork_id GROUP BY 1
), pm AS (
  SELECT pf.person_id, max(f.updated_at) AS m FROM person_filmwork pf JOIN filmwork f ON f.id = pf.filmwork_id GROUP BY 1
)
SELECT 'genre' AS kind, g.id, g.updated_at, gm.m AS film_updated_at
FROM genre g JOIN gm ON gm.genre_id = g.id WHERE g.updated_at IS NOT NULL AND gm.m > g.updated_at
UNION ALL
SELECT 'person', p.id, p.updated_at, pm.m
FROM person p JOIN pm ON pm.person_id = p.id WHERE p.updated_at IS NOT NULL AND pm.m > p.updated_at
