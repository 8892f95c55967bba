-- Valid person documents.
SELECT * FROM ({person_documents_all}) d
WHERE id IS NOT NULL AND fullname IS NOT NULL
  AND NOT coalesce(list_bool_or(list_transform(film_ids,
        lambda x: x.id IS NULL OR x.title IS NULL OR x.role IS NULL)), false)
