-- Each readable classified record's category: the user's unless null or empty, else the model's guess.
WITH records AS (
    SELECT seq,
           json_extract_string(value, '$.id') AS id,
           json_extract_string(value, '$.category_ml') AS category_ml,
           json_extract_string(value, '$.category') AS category
    FROM transaction_feed
    WHERE topic = 'classified_transactions'
      AND value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.id') = 'VARCHAR'
)
SELECT seq, id, category_ml,
       CASE WHEN category IS NOT NULL AND category <> '' THEN category ELSE category_ml END AS category
FROM records
