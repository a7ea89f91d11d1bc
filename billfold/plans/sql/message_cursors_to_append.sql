-- New message cursor rows at 2024-02-01 00:00:00 UTC: per mailbox, the newest message (ties to the
-- greatest id) among labelled messages at or after the cursor message, unless that row's id,
-- the UUIDv5 of "<message id>-<time>+0000", is already in the log.
WITH winners AS (
    SELECT mailbox_id, message_id, payload.headers AS headers
    FROM mail_messages
    QUALIFY row_number() OVER (PARTITION BY mailbox_id, message_id ORDER BY internal_date DESC, raw DESC) = 1
),
receipts AS (
    SELECT mailbox_id, message_id,
           try_strptime(
               regexp_extract(list_filter(headers, lambda h: h.name = 'Received')[1].value,
                   '\b(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} -\d{4}) \(\w{3}\)', 1),
               '%d %b %Y %H:%M:%S %z') AS received_at
    FROM winners
),
labelled AS (
    SELECT DISTINCT mailbox_id, message_id
    FROM mail_messages
    WHERE list_contains(coalesce(label_ids, []), 'INBOX')
      AND list_contains(coalesce(label_ids, []), 'Label_7302214459')
),
cursors AS (
    SELECT mailbox_id, message_id
    FROM message_cursors
    QUALIFY row_number() OVER (PARTITION BY mailbox_id ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1
),
cursor_times AS (
    SELECT c.mailbox_id, r.received_at AS cursor_time
    FROM cursors AS c JOIN receipts AS r USING (mailbox_id, message_id)
    WHERE r.received_at IS NOT NULL
),
scanned AS (
    SELECT r.mailbox_id, r.message_id, r.received_at
    FROM receipts AS r
    JOIN labelled USING (mailbox_id, message_id)
    LEFT JOIN cursor_times AS t USING (mailbox_id)
    WHERE t.cursor_time IS NULL OR r.received_at IS NULL OR r.received_at >= t.cursor_time
),
newest AS (
    SELECT mailbox_id, message_id
    FROM scanned
    WHERE received_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mailbox_id ORDER BY received_at DESC, message_id DESC) = 1
),
ids AS (
    SELECT mailbox_id, message_id,
           sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(message_id || '-2024-02-01 00:00:00+0000')) AS d
    FROM newest
),
rows AS (
    SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
           || translate(substr(d, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(d, 18, 3) || '-'
           || substr(d, 21, 12) AS id,
           message_id,
           TIMESTAMPTZ '2024-02-01 00:00:00+00' AS updated_at,
           mailbox_id
    FROM ids
)
SELECT * FROM rows WHERE id NOT IN (SELECT id FROM message_cursors WHERE id IS NOT NULL)
