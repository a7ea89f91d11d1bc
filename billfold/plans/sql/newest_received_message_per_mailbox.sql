-- Each mailbox's message with the greatest receipt time, ties to the greatest message id.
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
)
SELECT mailbox_id, message_id, received_at
FROM receipts
WHERE received_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mailbox_id ORDER BY received_at DESC, message_id DESC) = 1
