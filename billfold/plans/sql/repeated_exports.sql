-- Messages exported more than once, and whether the copies' raw text or label sets differ.
SELECT mailbox_id,
       message_id,
       count(*) AS copies,
       count(DISTINCT raw) > 1 AS raw_differs,
       count(DISTINCT list_sort(list_distinct(coalesce(label_ids, [])))) > 1 AS labels_differ
FROM mail_messages
GROUP BY mailbox_id, message_id
HAVING count(*) > 1
