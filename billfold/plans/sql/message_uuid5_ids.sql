-- UUIDv5 (DNS namespace) of every distinct message id.
WITH digests AS (
    SELECT DISTINCT message_id,
           sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(message_id)) AS d
    FROM mail_messages
)
SELECT message_id,
       substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
       || translate(substr(d, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(d, 18, 3) || '-'
       || substr(d, 21, 12) AS id
FROM digests
