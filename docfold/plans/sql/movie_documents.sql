-- Valid movie documents.
SELECT * FROM ({movie_documents_all}) docs
WHERE id IS NOT NULL AND imdb_rating IS NOT NULL AND genre IS NOT NULL AND title IS NOT NULL
  AND NOT coalesce(list_bool_or(list_transform(actors, lambda x: x.id IS NULL OR x.name IS NULL)), false)
  AND NOT coalesce(list_bool_or(list_transform(writers, lambda x: x.id IS NULL OR x.name IS NULL)), false)
