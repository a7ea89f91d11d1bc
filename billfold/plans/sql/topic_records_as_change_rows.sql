-- Readable topic records as change rows: each key's JSON string (null when null or absent), the
-- amount as written, and the sorted names of the ten keys the record carried.
WITH readable AS (
    SELECT seq, topic, value
    FROM transaction_feed
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.id') = 'VARCHAR'
)
SELECT seq, topic,
       json_extract_string(value, '$.id') AS id,
       json_extract_string(value, '$.message_id') AS message_id,
       json_extract_string(value, '$.transaction_type') AS transaction_type,
       CASE WHEN json_type(value, '$.amount') = 'VARCHAR' THEN json_extract_string(value, '$.amount')
            WHEN json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(value, '$.amount')::VARCHAR
       END AS amount_text,
       json_extract_string(value, '$.transaction_date') AS transaction_date,
       json_extract_string(value, '$.description') AS description,
       json_extract_string(value, '$.category') AS category,
       json_extract_string(value, '$.category_ml') AS category_ml,
       json_extract_string(value, '$.updated_at') AS updated_at,
       json_extract_string(value, '$.pipeline_source') AS pipeline_source,
       list_sort(list_distinct(list_filter(json_keys(value), lambda k: k IN ('id', 'message_id', 'transaction_type',
           'amount', 'transaction_date', 'description', 'category', 'category_ml', 'updated_at', 'pipeline_source'))))
           AS present
FROM readable
