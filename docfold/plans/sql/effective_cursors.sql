-- Where each pipeline resumes: its stored cursor or the epoch.
SELECT p.pipeline,
       CASE WHEN c.updated_at IS NOT NULL THEN c.updated_at ELSE TIMESTAMP '1970-01-01 00:00:00' END AS cursor_updated_at,
       CASE WHEN c.updated_at IS NOT NULL THEN c.id END AS cursor_id,
       CASE WHEN c.updated_at IS NOT NULL THEN 'stored' ELSE 'epoch' END AS origin
FROM (VALUES ('movies'), ('genre'), ('person')) p(pipeline)
LEFT JOIN sync_cursors c ON c.pipeline = p.pipeline
