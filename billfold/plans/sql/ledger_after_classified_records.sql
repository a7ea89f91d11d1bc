-- The stored ledger after every readable, conformable classified record is applied in seq order:
-- email records insert only (refused when the id already exists), all others upsert; each column
-- takes the value of the last accepted record that carried it, else the stored value.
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
accepted AS (
    SELECT * FROM marked WHERE NOT (is_insert AND seen)
),
folded AS (
    SELECT id,
           arg_max({'v': message_id}, seq) FILTER (WHERE list_contains(present, 'message_id')) AS message_id,
           arg_max({'v': transaction_type}, seq) FILTER (WHERE list_contains(present, 'transaction_type')) AS transaction_type,
           arg_max({'v': amount}, seq) FILTER (WHERE list_contains(present, 'amount')) AS amount,
           arg_max({'v': transaction_date}, seq) FILTER (WHERE list_contains(present, 'transaction_date')) AS transaction_date,
           arg_max({'v': description}, seq) FILTER (WHERE list_contains(present, 'description')) AS description,
           arg_max({'v': category_ml}, seq) FILTER (WHERE list_contains(present, 'category_ml')) AS category_ml,
           arg_max({'v': category}, seq) FILTER (WHERE list_contains(present, 'category')) AS category,
           arg_max({'v': updated_at}, seq) FILTER (WHERE list_contains(present, 'updated_at')) AS updated_at,
           arg_max({'v': pipeline_source}, seq) FILTER (WHERE list_contains(present, 'pipeline_source')) AS pipeline_source
    FROM accepted
    GROUP BY id
)
SELECT coalesce(l.id, f.id) AS id,
       CASE WHEN f.message_id IS NOT NULL THEN f.message_id.v ELSE l.message_id END AS message_id,
       CASE WHEN f.transaction_type IS NOT NULL THEN f.transaction_type.v ELSE l.transaction_type END AS transaction_type,
       CASE WHEN f.amount IS NOT NULL THEN f.amount.v ELSE l.amount END AS amount,
       CASE WHEN f.transaction_date IS NOT NULL THEN timezone('UTC', f.transaction_date.v) ELSE l.transaction_date END AS transaction_date,
       CASE WHEN f.description IS NOT NULL THEN f.description.v ELSE l.description END AS description,
       CASE WHEN f.category_ml IS NOT NULL THEN f.category_ml.v ELSE l.category_ml END AS category_ml,
       CASE WHEN f.category IS NOT NULL THEN f.category.v ELSE l.category END AS category,
       CASE WHEN f.updated_at IS NOT NULL THEN timezone('UTC', f.updated_at.v) ELSE l.updated_at END AS updated_at,
       CASE WHEN f.pipeline_source IS NOT NULL THEN f.pipeline_source.v ELSE l.pipeline_source END AS pipeline_source
FROM ledger AS l FULL OUTER JOIN folded AS f ON l.id = f.id
