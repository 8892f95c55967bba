-- Distinct link values whose entity, film or both are missing.
WITH v AS (
  SELECT 'genre_filmwork' AS link_table, genre_id AS entity_id, filmwork_id, CAST(NULL AS VARCHAR) AS role, count(*) AS rows,
         genre_id IN (SELECT id FROM genre) AS e_ok
  FROM genre_filmwork GROUP BY genre_id, filmwork_id
  UNION ALL
  SELECT 'person_filmwork', person_id, filmwork_id, role, count(*), person_id IN (SELECT id FROM person)
  FROM person_filmwork GROUP BY person_id, filmwork_id, role
), w AS (SELECT v.*, filmwork_id IN (SELECT id FROM filmwork) AS f_ok FROM v)
SELECT link_table, entity_id, filmwork_id, role,
       CASE WHEN NOT e_ok AND NOT f_ok THEN 'both' WHEN NOT e_ok THEN 'entity' ELSE 'film' END AS missing, rows
FROM w WHERE NOT e_ok OR NOT f_ok
