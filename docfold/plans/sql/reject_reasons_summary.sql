-- Rejected documents per pipeline and error code over the three full builds.
WITH m AS (SELECT * FROM ({movie_documents_all})),
g AS (SELECT * FROM ({genre_documents_all})),
p AS (SELECT * FROM ({person_documents_all})),
codes AS (
  SELECT 'movies' AS pipeline, [
    CASE WHEN id IS NULL THEN 'missing:id' END,
    CASE WHEN imdb_rating IS NULL THEN 'missing:imdb_rating' END,
    CASE WHEN genre IS NULL THEN 'missing:genre' END,
    CASE WHEN title IS NULL THEN 'missing:title' END,
    CASE WHEN coalesce(list_bool_or(list_transform(actors, lambda x: x.id IS NULL)), false) THEN 'missing:actors.id' END,
    CASE WHEN coalesce(list_bool_or(list_transform(actors, lambda x: x.name IS NULL)), false) THEN 'missing:actors.name' END,
    CASE WHEN coalesce(list_bool_or(list_transform(writers, lambda x: x.id IS NULL)), false) THEN 'missing:writers.id' END,
    CASE WHEN coalesce(list_bool_or(list_transform(writers, lambda x: x.name IS NULL)), false) THEN 'missing:writers.name' END
  ] AS c FROM m
  UNION ALL
  SELECT 'genre', [
    CASE WHEN id IS NULL THEN 'missing:id' END,
    CASE WHEN name IS NULL THEN 'missing:name' END,
    CASE WHEN coalesce(list_bool_or(list_transform(film_ids, lambda x: x.id IS NULL)), false) THEN 'missing:film_ids.id' END,
    CASE WHEN coalesce(list_bool_or(list_transform(film_ids, lambda x: x.title IS NULL)), false) THEN 'missing:film_ids.title' END
  ] FROM g
  UNION ALL
  SELECT 'person', [
    CASE WHEN id IS NULL THEN 'missing:id' END,
    CASE WHEN fullname IS NULL THEN 'missing:fullname' END,
    CASE WHEN coalesce(list_bool_or(list_transform(film_ids, lambda x: x.id IS NULL)), false) THEN 'missing:film_ids.id' END,
    CASE WHEN coalesce(list_bool_or(list_transform(film_ids, lambda x: x.title IS NULL)), false) THEN 'missing:film_ids.title' END,
    CASE WHEN coalesce(list_bool_or(list_transform(film_ids, lambda x: x.role IS NULL)), false) THEN 'missing:film_ids.role' END
  ] FROM p
), flat AS (SELECT pipeline, unnest(list_filter(c, lambda x: x IS NOT NULL)) AS error FROM codes)
SELECT pipeline, error, count(*) AS documents FROM flat GROUP BY pipeline, error
