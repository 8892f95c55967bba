-- For each person the ten others with whom they share most films; equal counts go to the smaller id.
WITH credits AS (
    SELECT DISTINCT person_id, filmwork_id FROM person_filmwork
    WHERE person_id IN (SELECT id FROM person) AND filmwork_id IN (SELECT id FROM filmwork)
), shared AS (
    SELECT a.person_id, b.person_id AS other_id, count(*) AS films
    FROM credits a JOIN credits b ON a.filmwork_id = b.filmwork_id AND a.person_id <> b.person_id
    GROUP BY a.person_id, b.person_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY films DESC, other_id) AS place FROM shared
)
SELECT person_id, CAST(place AS INTEGER) AS rank, other_id, full_name AS other_name, films
FROM ranked JOIN person ON person.id = other_id WHERE place <= 10
