-- Every genre document: each genre with its distinct linked films, sorted; none gives null.
WITH l AS (
  SELECT DISTINCT gf.genre_id, f.id, f.title, f.rating AS imdb_rating
  FROM genre_filmwork gf JOIN filmwork f ON f.id = gf.filmwork_id
), a AS (
  SELECT genre_id,
         list({'id': id, 'title': title, 'imdb_rating': imdb_rating}
              ORDER BY id NULLS FIRST, title NULLS FIRST, imdb_rating NULLS FIRST) AS film_ids
  FROM l GROUP BY genre_id
)
SELECT g.id, g.name, g.description, a.film_ids
FROM genre g LEFT JOIN a ON a.genre_id = g.id
