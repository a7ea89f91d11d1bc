-- Review forms that have no response at all: the ones left open.
SELECT form_id, name, mime_type, created_at
FROM review_forms AS f
WHERE NOT EXISTS (SELECT 1 FROM form_responses AS r WHERE r.form_id = f.form_id)
