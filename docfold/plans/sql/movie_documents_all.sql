-- Every movie document before validation: one per film, lists sorted, empty lists null.
WITH g AS (
  SELECT gf.filmwork_id, list(g.name ORDER BY g.name) FILTER (WHERE g.name IS NOT NULL) AS genre
  FROM genre_filmwork gf JOIN genre g ON g.id = gf.genre_id
  GROUP BY gf.filmwork_id
), c AS (
  SELECT pf.filmwork_id, pf.role, p.id AS pid, p.full_name AS name
  FROM person_filmwork pf JOIN person p ON p.id = pf.person_id
  WHERE pf.role IN ('actor', 'director', 'writer')
), ca AS (
  SELECT filmwork_id,
    list(name ORDER BY name) FILTER (WHERE role = 'director' AND name IS NOT NULL) AS directors,
    list(name ORDER BY name) FILTER (WHERE role = 'actor' AND name IS NOT NULL) AS actors_names,
    list(name ORDER BY name) FILTER (WHERE role = 'writer' AND name IS NOT NULL) AS writers_names,
    list({'id': pid, 'name': name} ORDER BY name NULLS FIRST, pid) FILTER (WHERE role = 'actor') AS actors,
    list({'id': pid, 'name': name} ORDER BY name NULLS FIRST, pid) FILTER (WHERE role = 'writer') AS writers
  FROM c GROUP BY filmwork_id
), docs AS (
  SELECT f.id, coalesce(f.rating, 0.0) AS imdb_rating, g.genre, f.title, f.description,
         array_to_string(ca.directors, '|') AS director, ca.actors_names, ca.writers_names, ca.actors, ca.writers
  FROM filmwork f LEFT JOIN g ON g.filmwork_id = f.id LEFT JOIN ca ON ca.filmwork_id = f.id
)
SELECT * FROM docs
