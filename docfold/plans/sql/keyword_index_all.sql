-- Exact-value entries of the three indices: keyword fields verbatim, one per list element, ratings as FLOAT.
WITH m AS (SELECT * FROM ({movie_documents})),
g AS (SELECT * FROM ({genre_documents})),
p AS (SELECT * FROM ({person_documents})),
e AS (
  SELECT 'movies' AS index_name, id AS doc_id, 'id' AS field, id AS value, CAST(NULL AS FLOAT) AS number FROM m
  UNION ALL SELECT 'movies', id, 'genre', unnest(genre), CAST(NULL AS FLOAT) FROM m
  UNION ALL SELECT 'movies', id, 'title.raw', title, CAST(NULL AS FLOAT) FROM m
  UNION ALL SELECT 'movies', id, 'imdb_rating', CAST(NULL AS VARCHAR), CAST(imdb_rating AS FLOAT) FROM m
  UNION ALL SELECT 'genre', id, 'id', id, CAST(NULL AS FLOAT) FROM g
  UNION ALL SELECT 'genre', id, 'description', description, CAST(NULL AS FLOAT) FROM g
  UNION ALL SELECT 'person', id, 'id', id, CAST(NULL AS FLOAT) FROM p
)
SELECT DISTINCT index_name, doc_id, field, value, number FROM e WHERE value IS NOT NULL OR number IS NOT NULL
