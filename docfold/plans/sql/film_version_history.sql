WITH rows AS (
  SELECT id, updated_at, NULL AS change_id, title, description, rating FROM filmwork
  UNION ALL
  SELECT DISTINCT id, updated_at, change_id, title, description, rating FROM filmwork_changes
), best AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC NULLS LAST) = 1
), numbered AS (
  SELECT *, row_number() OVER w AS version, lag(title) OVER w AS t, lag(description) OVER w AS d, lag(rating) OVER w AS r,
         lead(updated_at) OVER w AS valid_to
  FROM best WINDOW w AS (PARTITION BY id ORDER BY updated_at NULLS FIRST)
)
SELECT id, version, title, description, rating, change_id, updated_at AS valid_from, valid_to,
       CASE WHEN version > 1 THEN list_filter([CASE WHEN description IS DISTINCT FROM d THEN 'description' END,
            CASE WHEN rating IS DISTINCT FROM r THEN 'rating' END, CASE WHEN title IS DISTINCT FROM t THEN 'title' END],
            lambda x: x IS NOT NULL) END AS changed
FROM numbered
