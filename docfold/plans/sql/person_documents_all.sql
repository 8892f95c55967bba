-- Every person document: each person with the distinct (film, role) entries of their credits.
WITH l AS (
  SELECT DISTINCT pf.person_id, f.id, f.title, f.rating AS imdb_rating, pf.role
  FROM person_filmwork pf JOIN filmwork f ON f.id = pf.filmwork_id
), a AS (
  SELECT person_id,
         list({'id': id, 'title': title, 'imdb_rating': imdb_rating, 'role': role}
              ORDER BY id NULLS FIRST, title NULLS FIRST, imdb_rating NULLS FIRST, role NULLS FIRST) AS film_ids
  FROM l GROUP BY person_id
)
SELECT p.id, p.full_name AS fullname, a.film_ids
FROM person p LEFT JOIN a ON a.person_id = p.id
