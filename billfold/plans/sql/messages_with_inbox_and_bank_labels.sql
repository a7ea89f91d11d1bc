-- Distinct messages with at least one exported copy labelled INBOX and the bank label.
SELECT DISTINCT mailbox_id, message_id
FROM mail_messages
WHERE list_contains(coalesce(label_ids, []), 'INBOX')
  AND list_contains(coalesce(label_ids, []), 'Label_7302214459')
