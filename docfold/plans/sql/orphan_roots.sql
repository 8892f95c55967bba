-- Roots whose document carries no children.
SELECT 'movie' AS kind, f.id FROM filmwork f
WHERE NOT EXISTS (SELECT 1 FROM genre_filmwork gf JOIN genre g ON g.id = gf.genre_id WHERE gf.filmwork_id = f.id)
UNION ALL
SELECT 'genre', g.id FROM genre g
WHERE NOT EXISTS (SELECT 1 FROM genre_filmwork gf JOIN filmwork f ON f.id = gf.filmwork_id WHERE gf.genre_id = g.id)
UNION ALL
SELECT 'person', p.id FROM person p
WHERE NOT EXISTS (SELECT 1 FROM person_filmwork pf JOIN filmwork f ON f.id = pf.filmwork_id WHERE pf.person_id = p.id)
