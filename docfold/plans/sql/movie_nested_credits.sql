-- One row per actor and writer object of each valid movie document, with its 0-based position.
WITH docs AS (SELECT * FROM ({movie_documents}))
SELECT d.id AS doc_id, 'actors' AS path, CAST(i - 1 AS INTEGER) AS ordinal, d.actors[i].id AS id, d.actors[i].name AS name
FROM (SELECT * FROM docs WHERE actors IS NOT NULL) d, range(1, len(d.actors) + 1) t(i)
UNION ALL
SELECT d.id, 'writers', CAST(i - 1 AS INTEGER), d.writers[i].id, d.writers[i].name
FROM (SELECT * FROM docs WHERE writers IS NOT NULL) d, range(1, len(d.writers) + 1) t(i)
