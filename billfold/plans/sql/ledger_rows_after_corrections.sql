-- Each corrected record after its winning answer is applied: category and pipeline_source replaced,
-- every other column as stored; a record missing from the ledger holds only those three.
WITH latest AS (
    SELECT form_id, response_id, "lastSubmittedTime", answers
    FROM form_responses
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY "lastSubmittedTime" DESC, response_id DESC) = 1
),
answers AS (
    SELECT f.form_id,
           CASE WHEN regexp_matches(f.prompt, 'Record ID: "')
                THEN regexp_extract(f.prompt, '(?s)Record ID: "(.*?)"', 1) END AS record_id,
           l."lastSubmittedTime" AS submitted,
           map_values(l.answers)[1].textAnswers.answers[1].value AS category
    FROM review_forms AS f JOIN latest AS l USING (form_id)
    WHERE f.mime_type = 'application/vnd.google-apps.form' AND f.prompt IS NOT NULL
),
winners AS (
    SELECT record_id, category
    FROM answers
    WHERE record_id IS NOT NULL AND category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY submitted DESC, form_id DESC) = 1
)
SELECT w.record_id AS id, l.message_id, l.transaction_type, l.amount, l.transaction_date, l.description,
       l.category_ml, w.category, l.updated_at,
       'process_transaction_categorization_form_submission' AS pipeline_source
FROM winners AS w LEFT JOIN ledger AS l ON l.id = w.record_id
