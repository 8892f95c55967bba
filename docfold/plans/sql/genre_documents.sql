-- Valid genre documents.
SELECT * FROM ({genre_documents_all}) d
WHERE id IS NOT NULL AND name IS NOT NULL
  AND NOT coalesce(list_bool_or(list_transform(film_ids, lambda x: x.id IS NULL OR x.title IS NULL)), false)
