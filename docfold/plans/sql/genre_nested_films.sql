-- One row per embedded film of each valid genre document, with its 0-based position.
SELECT d.id AS doc_id, CAST(i - 1 AS INTEGER) AS ordinal, d.film_ids[i].id AS id, d.film_ids[i].title AS title,
       d.film_ids[i].imdb_rating AS imdb_rating
FROM (SELECT * FROM ({genre_documents}) WHERE film_ids IS NOT NULL) d, range(1, len(d.film_ids) + 1) t(i)
