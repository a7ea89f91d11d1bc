-- New history cursor rows at 2024-02-01 00:00:00 UTC: one per mailbox whose newest change-log
-- history id passed its stored cursor (or that has none), with id = UUIDv5 of "<id>-<time>+0000".
WITH newest AS (
    SELECT mailbox_id, max(TRY_CAST("historyId" AS BIGINT)) AS newest
    FROM mail_history
    GROUP BY mailbox_id
),
stored AS (
    SELECT mailbox_id, TRY_CAST(history_id AS BIGINT) AS stored
    FROM history_cursors
    QUALIFY row_number() OVER (PARTITION BY mailbox_id ORDER BY updated_at DESC NULLS LAST, id DESC NULLS LAST) = 1
),
moved AS (
    SELECT n.mailbox_id, CAST(n.newest AS VARCHAR) AS history_id
    FROM newest AS n LEFT JOIN stored AS s USING (mailbox_id)
    WHERE n.newest IS NOT NULL AND (s.stored IS NULL OR n.newest > s.stored)
),
digests AS (
    SELECT mailbox_id, history_id,
           sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(history_id || '-2024-02-01 00:00:00+0000')) AS d
    FROM moved
)
SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
       || translate(substr(d, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(d, 18, 3) || '-'
       || substr(d, 21, 12) AS id,
       history_id,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS updated_at,
       mailbox_id
FROM digests
WHERE substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-5' || substr(d, 14, 3) || '-'
      || translate(substr(d, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(d, 18, 3) || '-'
      || substr(d, 21, 12) NOT IN (SELECT id FROM history_cursors WHERE id IS NOT NULL)
