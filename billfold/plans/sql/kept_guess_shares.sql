-- Share of reviewed guesses the user kept, per guessed category and (category_ml null) overall.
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
),
reviewed AS (
    SELECT l.category_ml, w.category
    FROM winners AS w JOIN ledger AS l ON l.id = w.record_id
    WHERE l.category_ml IS NOT NULL
)
SELECT category_ml,
       count(*) AS reviewed,
       CAST(sum(CASE WHEN category = category_ml THEN 1 ELSE 0 END) AS BIGINT) AS kept,
       sum(CASE WHEN category = category_ml THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM reviewed
GROUP BY GROUPING SETS ((category_ml), ())
