-- Link values stored in two or more rows.
SELECT 'genre_filmwork' AS link_table, genre_id AS entity_id, filmwork_id, CAST(NULL AS VARCHAR) AS role, count(*) AS rows
FROM genre_filmwork GROUP BY genre_id, filmwork_id HAVING count(*) > 1
UNION ALL
SELECT 'person_filmwork', person_id, filmwork_id, role, count(*)
FROM person_filmwork GROUP BY person_id, filmwork_id, role HAVING count(*) > 1
