-- Each answered review form's latest response, its first answer and the record id in its prompt.
WITH latest AS (
    SELECT form_id, response_id, "lastSubmittedTime", answers
    FROM form_responses
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY "lastSubmittedTime" DESC, response_id DESC) = 1
)
SELECT f.form_id,
       CASE WHEN regexp_matches(f.prompt, 'Record ID: "')
            THEN regexp_extract(f.prompt, '(?s)Record ID: "(.*?)"', 1) END AS record_id,
       l.response_id,
       l."lastSubmittedTime",
       map_values(l.answers)[1].textAnswers.answers[1].value AS category
FROM review_forms AS f JOIN latest AS l USING (form_id)
WHERE f.mime_type = 'application/vnd.google-apps.form' AND f.prompt IS NOT NULL
