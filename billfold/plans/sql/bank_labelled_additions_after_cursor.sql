-- Messages added with the bank label by change-log entries after each mailbox's history cursor,
-- with the smallest entry id that added them.
WITH starts AS (
    SELECT mailbox_id, TRY_CAST(history_id AS BIGINT) AS start_id
    FROM history_cursors
    QUALIFY row_number() OVER (PARTITION BY mailbox_id ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1
),
entries AS (
    SELECT h.mailbox_id, TRY_CAST(e.id AS BIGINT) AS entry_id, e."messagesAdded" AS added
    FROM mail_history AS h, unnest(h.history) AS t(e)
),
kept AS (
    SELECT e.mailbox_id, e.entry_id, a.message AS m
    FROM entries AS e LEFT JOIN starts AS s USING (mailbox_id), unnest(e.added) AS u(a)
    WHERE e.entry_id IS NOT NULL AND e.added IS NOT NULL
      AND (s.start_id IS NULL OR e.entry_id > s.start_id)
)
SELECT mailbox_id, m.id AS message_id, m."threadId" AS thread_id, min(entry_id) AS first_history_id
FROM kept
WHERE m."labelIds" IS NOT NULL AND list_contains(m."labelIds", 'Label_7302214459')
GROUP BY mailbox_id, m.id, m."threadId"
