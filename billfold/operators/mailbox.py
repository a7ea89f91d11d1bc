"""Mailbox scans, cursors and change-log flattening over many mailboxes.

Cursors are append-only logs: the newest row per mailbox (by ``updated_at``,
ties to the greatest ``id``) is the current cursor.  Scans keep messages
received at or after the receipt time of the mailbox's cursor message.

Per-mailbox values (a cursor, a cursor time) are joined to per-message rows on
``mailbox_id``.  That side holds one row per mailbox; adaptive execution
broadcasts it when its measured size is small and otherwise splits a mailbox
holding a large share of all mail across tasks (skew join).  Aggregates by
mailbox (latest message, newest history id) combine partially on the map side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.config import BANK_LABEL
from billfold.functions.ids import cursor_id
from billfold.operators.messages import MESSAGE_KEY, received_times


def has_labels(label_ids: Column, labels: list[str], match: str = "all") -> Column:
    """True when ``label_ids`` holds every (``all``) or any (``any``) of ``labels``.

    A null list holds no label.  An empty ``labels`` keeps everything with
    ``all`` and nothing with ``any``.
    """
    held = F.coalesce(label_ids, F.array().cast("array<string>"))
    wanted = [F.lit(x) for x in labels]
    if match == "all":
        return F.lit(True) if not labels else F.forall(F.array(*wanted), lambda x: F.array_contains(held, x))
    if match == "any":
        return F.lit(False) if not labels else F.exists(F.array(*wanted), lambda x: F.array_contains(held, x))
    raise ValueError(f"match must be 'all' or 'any', not {match!r}")


def scan_mailbox(messages: DataFrame, labels: list[str], match: str = "all") -> DataFrame:
    """Distinct messages with at least one exported copy carrying the labels."""
    return messages.where(has_labels(F.col("label_ids"), labels, match)).select(*MESSAGE_KEY).distinct()


def latest_cursor(log: DataFrame, value_col: str) -> DataFrame:
    """Newest cursor row per mailbox: greatest ``updated_at``, ties to greatest ``id``."""
    best = F.max_by(F.struct("id", value_col, "updated_at"), F.struct("updated_at", "id")).alias("_c")
    return log.groupBy("mailbox_id").agg(best).select(
        "mailbox_id", F.col("_c.id").alias("id"), F.col(f"_c.{value_col}").alias(value_col),
        F.col("_c.updated_at").alias("updated_at"),
    )


def cursor_times(receipts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per mailbox, the receipt time of its latest cursor's message (if known)."""
    cur = latest_cursor(cursors, "message_id").select("mailbox_id", "message_id")
    return cur.join(receipts, MESSAGE_KEY, "inner").select(
        "mailbox_id", F.col("received_at").alias("cursor_time")
    ).where(F.col("cursor_time").isNotNull())


def since_cursor(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Rows received at or after their mailbox's cursor time, or with none.

    ``rows`` has ``mailbox_id`` and ``received_at``; ``times`` is the output
    of :func:`cursor_times`.
    """
    joined = rows.join(times, "mailbox_id", "left")
    keep = (
        F.col("cursor_time").isNull()
        | F.col("received_at").isNull()
        | (F.col("received_at") >= F.col("cursor_time"))
    )
    return joined.where(keep).drop("cursor_time")


def messages_since_cursor(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Distinct messages at or after each mailbox's cursor message."""
    receipts = received_times(messages)
    return since_cursor(receipts, cursor_times(receipts, cursors)).select(*MESSAGE_KEY)


def latest_message(receipts: DataFrame) -> DataFrame:
    """Per mailbox, the message with the greatest receipt time (ties: greatest id)."""
    timed = receipts.where(F.col("received_at").isNotNull())
    best = F.max(F.struct("received_at", "message_id")).alias("_m")
    return timed.groupBy("mailbox_id").agg(best).select(
        "mailbox_id", F.col("_m.message_id").alias("message_id"), F.col("_m.received_at").alias("received_at")
    )


def cursor_candidates(scanned: DataFrame, as_of: Column) -> DataFrame:
    """One new message-cursor row per mailbox naming the newest scanned message."""
    newest = latest_message(scanned)
    return newest.select(
        cursor_id(F.col("message_id"), as_of).alias("id"),
        "message_id",
        as_of.cast("timestamp").alias("updated_at"),
        "mailbox_id",
    )


def new_cursor_rows(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Candidates whose id is not yet in the cursor log (appending twice adds nothing)."""
    return candidates.join(log.select("id"), "id", "left_anti")


def history_entries(history: DataFrame) -> DataFrame:
    """Change-log entries, one row per (mailbox_id, entry) with the entry id as an integer."""
    entries = history.select("mailbox_id", F.explode("history").alias("e"))
    return entries.select("mailbox_id", F.col("e.id").try_cast("bigint").alias("entry_id"), "e")


def added_messages(history: DataFrame, history_cursors: DataFrame, label: str = BANK_LABEL) -> DataFrame:
    """Messages added with ``label`` after each mailbox's history cursor.

    Entries without an id or without ``messagesAdded`` are skipped; a message
    added by several entries (or pages fetched twice) gives one row with the
    smallest entry id that added it.
    """
    start = latest_cursor(history_cursors, "history_id").select(
        "mailbox_id", F.col("history_id").try_cast("bigint").alias("start_id")
    )
    entries = history_entries(history).where(F.col("entry_id").isNotNull() & F.col("e.messagesAdded").isNotNull())
    with_start = entries.join(start, "mailbox_id", "left").where(
        F.col("start_id").isNull() | (F.col("entry_id") > F.col("start_id"))
    )
    added = with_start.select("mailbox_id", "entry_id", F.explode("e.messagesAdded").alias("a"))
    labelled = added.where(F.coalesce(F.array_contains(F.col("a.message.labelIds"), label), F.lit(False)))
    messages = labelled.select(
        "mailbox_id", F.col("a.message.id").alias("message_id"), F.col("a.message.threadId").alias("thread_id"), "entry_id"
    )
    # Dealt by message before grouping; else the join above would keep a mailbox in one task.
    return messages.repartition("mailbox_id", "message_id").groupBy("mailbox_id", "message_id", "thread_id").agg(
        F.min("entry_id").alias("first_history_id")
    )


def history_changes(history: DataFrame) -> DataFrame:
    """Every change to a message in the change logs, with the labels it leaves the message.

    ``step`` orders the changes of one entry: additions (0), removed labels (1), deletions (2).
    Changes without a message id or an integer entry id are skipped.
    """

    def changes(name: str, step: int, labels: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.col(f"e.{name}"),
            lambda c: F.struct(
                F.lit(step).alias("step"), c["message"]["id"].alias("message_id"), labels(c).alias("labels")
            ),
        )

    none = F.array().cast("array<string>")
    held = lambda c: F.coalesce(c["message"]["labelIds"], none)
    all_changes = F.flatten(F.array_compact(F.array(
        changes("messagesAdded", 0, held),
        changes("labelsRemoved", 1, lambda c: F.array_except(held(c), F.coalesce(c["labelIds"], none))),
        changes("messagesDeleted", 2, lambda c: none),
    )))
    return (
        history_entries(history)
        .where(F.col("entry_id").isNotNull())
        .select("mailbox_id", "entry_id", F.explode(all_changes).alias("c"))
        .where(F.col("c.message_id").isNotNull())
        .select(
            "mailbox_id", "c.message_id", "entry_id", "c.step",
            F.array_sort(F.array_distinct(F.array_compact("c.labels"))).alias("labels"),
        )
    )


def synced_messages(messages: DataFrame, history: DataFrame) -> DataFrame:
    """What each mailbox holds today: ``label_ids`` per message, and whether it was ``exported``.

    The last change of a message decides: the greatest entry id, then the later step.  Changes
    that tie leave only the labels that all of them leave.  A message without changes has the
    labels of all its exported copies together; a deleted one is left out.
    """
    copies = messages.select(
        *MESSAGE_KEY, F.lit(None).cast("bigint").alias("entry_id"), F.lit(-1).alias("step"),
        F.array_sort(F.array_distinct(F.array_compact(F.coalesce("label_ids", F.array().cast("array<string>"))))).alias("labels"),
    )
    # The distinct outcomes of one entry for one message are few: they come from a single log entry.
    at = copies.unionByName(history_changes(history)).groupBy(*MESSAGE_KEY, "entry_id", "step").agg(
        F.collect_set("labels").alias("left")
    )
    last = at.groupBy(*MESSAGE_KEY).agg(
        F.max_by(F.struct("step", "left"), F.struct("entry_id", "step")).alias("_last"),
        F.max(F.col("step") == -1).alias("exported"),
    )
    left = F.col("_last.left")
    labels = F.when(F.col("_last.step") == -1, F.array_distinct(F.flatten(left))).otherwise(
        F.reduce(left, F.get(left, 0), F.array_intersect)
    )
    return last.where("_last.step < 2").select(*MESSAGE_KEY, F.array_sort(labels).alias("label_ids"), "exported")


def history_cursor_rows(history: DataFrame, history_cursors: DataFrame, as_of: Column) -> DataFrame:
    """A new history cursor per mailbox whose change log moved past its stored cursor."""
    newest = history.groupBy("mailbox_id").agg(F.max(F.col("historyId").try_cast("bigint")).alias("newest"))
    stored = latest_cursor(history_cursors, "history_id").select(
        "mailbox_id", F.col("history_id").try_cast("bigint").alias("stored")
    )
    moved = newest.join(stored, "mailbox_id", "left").where(
        F.col("newest").isNotNull() & (F.col("stored").isNull() | (F.col("newest") > F.col("stored")))
    )
    value = F.col("newest").cast("string")
    return moved.select(
        cursor_id(value, as_of).alias("id"),
        value.alias("history_id"),
        as_of.cast("timestamp").alias("updated_at"),
        "mailbox_id",
    )


def month_round(internal_date: Column, year: int = 2024) -> Column:
    """Round (1..12) of a monthly replay that first sees a message of this date.

    Round ``i`` sees messages dated before the start of month ``i + 1`` of
    ``year``; mail before the year falls in round 1, mail after it in none.
    """
    ts = F.timestamp_millis(internal_date)
    start = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    end = F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(ts < start, F.lit(1)).when(ts < end, F.month(ts))


def first_scan_rounds(seen: DataFrame) -> DataFrame:
    """First round in which each message is scanned by cursor-based ingestion.

    ``seen`` has ``mailbox_id, message_id, first_round, received_at``; other
    columns are kept.  After
    each round a mailbox's cursor time becomes the greatest receipt time it has
    scanned, which is the greatest receipt time among all messages it has seen
    so far (every message at or after the previous cursor is scanned, and the
    previous cursor is itself a seen receipt time).  So a message is scanned
    in the round it is first seen if its receipt time is null or not before
    the running maximum of the earlier rounds, and never otherwise, because the
    cursor only moves forward.
    """
    per_round = seen.groupBy("mailbox_id", "first_round").agg(F.max("received_at").alias("round_max"))
    upto = Window.partitionBy("mailbox_id").orderBy("first_round").rowsBetween(Window.unboundedPreceding, -1)
    before = per_round.select(
        "mailbox_id", "first_round", F.max("round_max").over(upto).alias("cursor_time")
    )
    joined = seen.join(before, ["mailbox_id", "first_round"], "left")
    scanned = (
        F.col("cursor_time").isNull()
        | F.col("received_at").isNull()
        | (F.col("received_at") >= F.col("cursor_time"))
    )
    return joined.where(scanned).drop("cursor_time", "received_at").withColumnRenamed("first_round", "round")
