-- Each response to the manual-entry form as a transaction record at 2024-02-01 00:00:00 UTC:
-- the first text value of each of the five questions, and whether all five were answered.
WITH questions AS (
    SELECT DISTINCT form_id, field, question_id FROM form_questions
),
responses AS (
    SELECT form_id, response_id, answers
    FROM form_responses
    WHERE form_id IN (SELECT form_id FROM questions)
    QUALIFY row_number() OVER (PARTITION BY form_id, response_id ORDER BY "lastSubmittedTime" DESC) = 1
),
answers AS (
    SELECT r.form_id, r.response_id, q.field,
           r.answers[q.question_id].textAnswers.answers[1].value AS value
    FROM responses AS r JOIN questions AS q USING (form_id)
),
pivoted AS (
    SELECT form_id, response_id,
           max(value) FILTER (WHERE field = 'transaction_type') AS transaction_type,
           max(value) FILTER (WHERE field = 'amount') AS amount,
           max(value) FILTER (WHERE field = 'transaction_date') AS transaction_date,
           max(value) FILTER (WHERE field = 'category') AS category,
           max(value) FILTER (WHERE field = 'description') AS description
    FROM answers
    GROUP BY form_id, response_id
),
digests AS (
    SELECT *, sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(form_id || ':' || response_id)) AS d
    FROM pivoted
)
SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
       || translate(substr(d, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(d, 18, 3) || '-'
       || substr(d, 21, 12) AS id,
       response_id, transaction_type, amount, transaction_date, category, description,
       transaction_type IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
           AND category IS NOT NULL AND description IS NOT NULL AS complete,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS updated_at,
       'log_transaction_form_submission' AS pipeline_source
FROM digests
