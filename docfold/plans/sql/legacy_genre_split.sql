-- The legacy genre string split back on '|'.
WITH r AS (
  SELECT gf.filmwork_id AS id, string_agg(g.name, '|' ORDER BY g.name) AS genre
  FROM genre_filmwork gf JOIN genre g ON g.id = gf.genre_id JOIN filmwork f ON f.id = gf.filmwork_id
  WHERE g.name IS NOT NULL GROUP BY gf.filmwork_id
)
SELECT id, CAST(i - 1 AS INTEGER) AS ordinal, string_split(genre, '|')[i] AS genre
FROM r, range(1, len(string_split(genre, '|')) + 1) t(i)
