-- One event per readable classified record: its id and the model's predicted category.
SELECT seq,
       json_extract_string(value, '$.id') AS transaction_id,
       json_extract_string(value, '$.category_ml') AS category
FROM transaction_feed
WHERE topic = 'classified_transactions'
  AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.id') = 'VARCHAR'
