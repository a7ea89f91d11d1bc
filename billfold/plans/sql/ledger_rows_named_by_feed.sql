-- Ledger rows whose id is the string id of some readable topic record.
SELECT l.*
FROM ledger AS l
WHERE l.id IN (
    SELECT json_extract_string(value, '$.id')
    FROM transaction_feed
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.id') = 'VARCHAR'
)
