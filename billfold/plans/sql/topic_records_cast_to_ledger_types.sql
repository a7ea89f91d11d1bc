-- Every readable topic record with its amount, transaction date and update time cast to ledger types,
-- and the first cast that failed.
WITH readable AS (
    SELECT seq, value
    FROM transaction_feed
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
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
)
SELECT seq, id, amount, timezone('UTC', transaction_date) AS transaction_date, timezone('UTC', updated_at) AS updated_at,
       CASE WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad amount'
            WHEN date_text IS NOT NULL AND transaction_date IS NULL THEN 'bad date'
            WHEN time_text IS NOT NULL AND updated_at IS NULL THEN 'bad time' END AS reject_reason
FROM conformed
