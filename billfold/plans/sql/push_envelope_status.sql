-- Each pushed notification body marked empty, malformed or valid, with its base64 data decoded as
-- UTF-8 text and the form id, mailbox address and history id it carries.
WITH envelopes AS (
    SELECT delivery_id, received_at, endpoint, body,
           json_valid(body) AS is_json,
           json_type(CASE WHEN json_valid(body) THEN body END) AS kind
    FROM push_envelopes
),
marked AS (
    SELECT *,
           CASE
               WHEN trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
               WHEN kind = 'NULL' THEN 'empty'
               WHEN kind = 'BOOLEAN' AND json_extract_string(body, '$') = 'false' THEN 'empty'
               WHEN kind = 'OBJECT' AND len(json_keys(body)) = 0 THEN 'empty'
               WHEN kind = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
               WHEN kind = 'OBJECT' AND list_contains(json_keys(body), 'message') THEN 'valid'
               ELSE 'malformed'
           END AS status
    FROM envelopes
),
decoded AS (
    SELECT *,
           CASE WHEN status = 'valid'
                THEN try(decode(from_base64(json_extract_string(body, '$.message.data')))) END AS data
    FROM marked
),
inner_json AS (
    SELECT *, CASE WHEN json_valid(data) THEN data END AS data_json
    FROM decoded
)
SELECT delivery_id, received_at, endpoint, status, data,
       CASE WHEN status = 'valid' THEN json_extract_string(body, '$.message.attributes.formId') END AS form_id,
       CASE WHEN json_type(data_json) = 'OBJECT' THEN json_extract_string(data_json, '$.emailAddress') END
           AS email_address,
       CASE WHEN json_type(data_json) = 'OBJECT'
            THEN TRY_CAST(json_extract(data_json, '$.historyId') AS BIGINT) END AS history_id
FROM inner_json
