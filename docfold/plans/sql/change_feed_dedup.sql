-- Each change once.
SELECT DISTINCT change_id, id, title, description, rating, updated_at, arrived_at, source_file FROM filmwork_changes
