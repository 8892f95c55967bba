-- The flat legacy row per film: pipe-joined genre and credit lists, credits packed as "id,name".
WITH g AS (
  SELECT gf.filmwork_id, string_agg(g.name, '|' ORDER BY g.name) AS genre
  FROM genre_filmwork gf JOIN genre g ON g.id = gf.genre_id
  WHERE g.name IS NOT NULL
  GROUP BY gf.filmwork_id
), c AS (
  SELECT pf.filmwork_id, pf.role, p.id AS pid, p.full_name AS name
  FROM person_filmwork pf JOIN person p ON p.id = pf.person_id
  WHERE pf.role IN ('actor', 'director', 'writer')
), ca AS (
  SELECT filmwork_id,
    string_agg(name, '|' ORDER BY name) FILTER (WHERE role = 'director' AND name IS NOT NULL) AS director,
    string_agg(name, '|' ORDER BY name) FILTER (WHERE role = 'actor' AND name IS NOT NULL) AS actors_names,
    string_agg(name, '|' ORDER BY name) FILTER (WHERE role = 'writer' AND name IS NOT NULL) AS writers_names,
    string_agg(pid || ',' || coalesce(name, ''), '|' ORDER BY name NULLS FIRST, pid) FILTER (WHERE role = 'actor') AS actors,
    string_agg(pid || ',' || coalesce(name, ''), '|' ORDER BY name NULLS FIRST, pid) FILTER (WHERE role = 'writer') AS writers
  FROM c GROUP BY filmwork_id
)
SELECT f.id, coalesce(f.rating, 0.0) AS imdb_rating, g.genre, f.title, f.description,
       ca.director, ca.actors_names, ca.writers_names, ca.actors, ca.writers
FROM filmwork f LEFT JOIN g ON g.filmwork_id = f.id LEFT JOIN ca ON ca.filmwork_id = f.id
