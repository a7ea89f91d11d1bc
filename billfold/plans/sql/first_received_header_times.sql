-- Receipt time of each distinct message: the date in its first header named exactly Received,
-- written with an English weekday, a negative offset and a three-letter zone comment.
WITH winners AS (
    SELECT mailbox_id, message_id, payload.headers AS headers
    FROM mail_messages
    QUALIFY row_number() OVER (PARTITION BY mailbox_id, message_id ORDER BY internal_date DESC, raw DESC) = 1
),
firsts AS (
    SELECT mailbox_id, message_id, list_filter(headers, lambda h: h.name = 'Received')[1].value AS v
    FROM winners
)
SELECT mailbox_id,
       message_id,
       try_strptime(
           regexp_extract(v, '\b(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{1,2} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} -\d{4}) \(\w{3}\)', 1),
           '%d %b %Y %H:%M:%S %z') AS received_at
FROM firsts
