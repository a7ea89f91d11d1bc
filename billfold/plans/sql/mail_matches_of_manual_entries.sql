-- Every manual entry with the mail transactions of equal type and amount within three days.
WITH entries AS (
    SELECT id, message_id, transaction_type, amount, CAST(transaction_date AS DATE) AS day
    FROM ledger
    WHERE NOT isnan(amount)
)
SELECT manual.id,
       arg_min(mail.id, (abs(manual.day - mail.day), mail.id)) AS mail_id,
       CAST(min(abs(manual.day - mail.day)) AS INTEGER) AS days_apart,
       count(*) AS matches
FROM entries AS manual
JOIN entries AS mail
  ON manual.transaction_type = mail.transaction_type
 AND manual.amount = mail.amount
 AND abs(manual.day - mail.day) <= 3
WHERE manual.message_id IS NULL AND mail.message_id IS NOT NULL
GROUP BY manual.id
