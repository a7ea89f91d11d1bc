-- Topic records that are not a JSON object with a string id, with the first reason that applies.
SELECT seq,
       topic,
       CASE
           WHEN value IS NULL THEN 'null value'
           WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
           ELSE 'no id'
       END AS reason
FROM transaction_feed
WHERE value IS NULL
   OR NOT json_valid(value)
   OR json_type(value) <> 'OBJECT'
   OR coalesce(json_type(value, '$.id'), 'NULL') <> 'VARCHAR'
