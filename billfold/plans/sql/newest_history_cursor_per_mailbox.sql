-- The newest history cursor of each mailbox: greatest updated_at, ties to greatest id.
SELECT mailbox_id, id, history_id, updated_at
FROM history_cursors
QUALIFY row_number() OVER (
    PARTITION BY mailbox_id ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1
