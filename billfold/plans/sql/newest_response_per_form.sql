-- The newest response of each form, comparing lastSubmittedTime as text, ties to greatest response_id.
SELECT form_id, response_id, "lastSubmittedTime", CAST("lastSubmittedTime" AS TIMESTAMPTZ) AS submitted_at
FROM (SELECT DISTINCT form_id, response_id, "lastSubmittedTime" FROM form_responses)
QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY "lastSubmittedTime" DESC, response_id DESC) = 1
