-- Distinct messages received at or after their mailbox's cursor message, or with no receipt time;
-- every message of a mailbox without a usable cursor.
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
cursors AS (
    SELECT mailbox_id, message_id
    FROM message_cursors
    QUALIFY row_number() OVER (PARTITION BY mailbox_id ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1
),
cursor_times AS (
    SELECT c.mailbox_id, r.received_at AS cursor_time
    FROM cursors AS c JOIN receipts AS r USING (mailbox_id, message_id)
    WHERE r.received_at IS NOT NULL
)
SELECT r.mailbox_id, r.message_id
FROM receipts AS r LEFT JOIN cursor_times AS t USING (mailbox_id)
WHERE t.cursor_time IS NULL OR r.received_at IS NULL OR r.received_at >= t.cursor_time
