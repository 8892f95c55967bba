-- Per film and exact role value: the credited (id, name) pairs, sorted by name then id, and their count.
SELECT pf.filmwork_id, pf.role,
       list({'id': p.id, 'name': p.full_name} ORDER BY p.full_name NULLS FIRST, p.id) AS members,
       count(*) AS credits
FROM person_filmwork pf JOIN person p ON p.id = pf.person_id JOIN filmwork f ON f.id = pf.filmwork_id
GROUP BY pf.filmwork_id, pf.role
