-- What each mailbox holds after its change log: the last change of a message decides its labels
-- (greatest entry id; deletions after label removals after additions), deleted messages are gone,
-- and messages without a change have the labels of all their exported copies.
WITH entries AS (
    SELECT mailbox_id, TRY_CAST(e.id AS BIGINT) AS entry_id, e
    FROM (SELECT mailbox_id, unnest(history) AS e FROM mail_history)
),
changes AS (
    SELECT mailbox_id, entry_id, 0 AS step, c.message.id AS message_id, coalesce(c.message.labelIds, []) AS labels
    FROM (SELECT mailbox_id, entry_id, unnest(e.messagesAdded) AS c FROM entries)
    UNION ALL
    SELECT mailbox_id, entry_id, 1, c.message.id,
           list_filter(coalesce(c.message.labelIds, []), lambda x: NOT list_contains(coalesce(c.labelIds, []), x))
    FROM (SELECT mailbox_id, entry_id, unnest(e.labelsRemoved) AS c FROM entries)
    UNION ALL
    SELECT mailbox_id, entry_id, 2, c.message.id, []
    FROM (SELECT mailbox_id, entry_id, unnest(e.messagesDeleted) AS c FROM entries)
),
last AS (
    SELECT row_number() OVER () AS n, *
    FROM (
        SELECT * FROM changes
        WHERE message_id IS NOT NULL AND entry_id IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY mailbox_id, message_id ORDER BY entry_id DESC, step DESC) = 1
    )
),
ties AS (
    SELECT mailbox_id, message_id, any_value(step) AS step, count(*) AS changes FROM last GROUP BY ALL
),
kept AS (
    SELECT mailbox_id, message_id, label, count(DISTINCT n) AS changes
    FROM (SELECT n, mailbox_id, message_id, unnest(labels) AS label FROM last)
    WHERE label IS NOT NULL
    GROUP BY ALL
),
exported AS (
    SELECT mailbox_id, message_id, coalesce(list_sort(list_distinct(flatten(list(coalesce(label_ids, []))))), []) AS labels
    FROM mail_messages GROUP BY ALL
)
SELECT coalesce(t.mailbox_id, x.mailbox_id) AS mailbox_id,
       coalesce(t.message_id, x.message_id) AS message_id,
       CASE WHEN t.message_id IS NULL THEN x.labels
            ELSE coalesce((SELECT list(k.label ORDER BY k.label) FROM kept AS k
                           WHERE k.mailbox_id = t.mailbox_id AND k.message_id = t.message_id AND k.changes = t.changes), [])
       END AS label_ids,
       x.message_id IS NOT NULL AS exported
FROM ties AS t FULL OUTER JOIN exported AS x ON t.mailbox_id = x.mailbox_id AND t.message_id = x.message_id
WHERE t.step IS DISTINCT FROM 2
