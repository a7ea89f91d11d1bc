-- Forms (any name) of the review-form file type created before 2025.
SELECT form_id, name, mime_type, created_at
FROM review_forms
WHERE mime_type = 'application/vnd.google-apps.form'
  AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
