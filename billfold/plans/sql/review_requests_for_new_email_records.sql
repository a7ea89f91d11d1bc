-- One review request per email record newly inserted into the ledger: the form's name, the prompt
-- naming the model's guess and the record's conformed values, and the nine options in form order.
WITH readable AS (
    SELECT seq, value
    FROM transaction_feed
    WHERE topic = 'classified_transactions'
      AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.id') = 'VARCHAR'
),
parsed AS (
    SELECT seq,
           json_extract_string(value, '$.id') AS id,
           json_extract_string(value, '$.message_id') AS message_id,
           json_extract_string(value, '$.transaction_type') AS transaction_type,
           CASE WHEN json_type(value, '$.amount') = 'VARCHAR' THEN json_extract_string(value, '$.amount')
                WHEN json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(value, '$.amount')::VARCHAR
           END AS amount_text,
           json_extract_string(value, '$.transaction_date') AS date_text,
           json_extract_string(value, '$.description') AS description,
           json_extract_string(value, '$.category_ml') AS category_ml,
           json_extract_string(value, '$.category') AS category,
           json_extract_string(value, '$.updated_at') AS time_text,
           json_extract_string(value, '$.pipeline_source') AS pipeline_source,
           list_filter(json_keys(value), lambda k: k IN ('id', 'message_id', 'transaction_type', 'amount',
               'transaction_date', 'description', 'category', 'category_ml', 'updated_at', 'pipeline_source')) AS present
    FROM readable
),
conformed AS (
    SELECT *,
           CASE WHEN regexp_full_match(replace(amount_text, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(amount_text, ',', '') AS DOUBLE) END AS amount,
           coalesce(
               CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_text, '%Y-%m-%d') END,
               CASE WHEN regexp_full_match(date_text, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN try_strptime(date_text, '%B %d, %Y') END
           ) AS transaction_date,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS updated_at
    FROM parsed
),
changes AS (
    SELECT *, pipeline_source IS NOT DISTINCT FROM 'parse_email' AS is_insert
    FROM conformed
    WHERE NOT (amount_text IS NOT NULL AND amount IS NULL)
      AND NOT (date_text IS NOT NULL AND transaction_date IS NULL)
      AND NOT (time_text IS NOT NULL AND updated_at IS NULL)
),
marked AS (
    SELECT c.*,
           (l.id IS NOT NULL OR c.seq <> min(c.seq) OVER (PARTITION BY c.id)) AS seen
    FROM changes AS c LEFT JOIN (SELECT DISTINCT id FROM ledger) AS l USING (id)
),
inserted AS (
    SELECT * FROM marked WHERE is_insert AND NOT seen
),
shown AS (
    SELECT *,
           coalesce(strftime(transaction_date, '%B %d, %Y'), 'None') AS date_shown,
           coalesce(regexp_replace(CAST(CAST(amount AS DECIMAL(18, 2)) AS VARCHAR), '0$', ''), 'None') AS amount_shown,
           sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('review-form:' || id)) AS d
    FROM inserted
)
SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
       || translate(substr(d, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(d, 18, 3) || '-'
       || substr(d, 21, 12) AS form_id,
       id AS record_id,
       'Categorize "' || coalesce(description, 'None') || '" Transaction' AS name,
       'A transaction was recorded with the following details. It was automatically assigned to the following category: "'
       || coalesce(category_ml, 'None') || '". If this is inaccurate, please assign an appropriate category.' || chr(9)
       || 'Record ID: "' || id || '"; Message ID: "' || coalesce(message_id, 'None')
       || '"; Transaction Type: "' || coalesce(transaction_type, 'None')
       || '"; Transaction Date: "' || date_shown || '"; Description: "' || coalesce(description, 'None')
       || '"; Amount: "' || amount_shown || '"' AS prompt,
       ['Living Expenses', 'Food', 'Transportation', 'Healthcare', 'Savings & Investments', 'Entertainment',
        'Education', 'Travel', 'Personal & Miscellaneous'] AS options
FROM shown
