"""Jobs over exported mail: decoding, extraction, scans, cursors, ingestion.

Each job takes a session and the folder holding the deployment's tables, and
returns a DataFrame.  Jobs whose work includes writing (topic records, a
quarantine, cursor appends, the ledger) write under ``out_dir``, by default a
fresh folder in the session's checkpoint directory, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import BANK_LABEL, DEFAULT_AS_OF, DEFAULT_LABELS, LEDGER_COLUMNS, run_dir, shared_dir, use_utc
from billfold.functions.dates import parse_long_date
from billfold.functions.ids import uuid5_dns
from billfold.functions.mime import first_received_at
from billfold.operators import mailbox as MB
from billfold.operators import merge
from billfold.operators import messages as M
from billfold.operators.formats import WITH_FORWARDED, read_formats
from billfold.sources.mail_files import ARCHIVE_FILE, MESSAGE_FILE, read_mailbox_archives, read_message_files
from billfold.sources.sinks import record_json, write_table, write_topic
from billfold.sources.tables import read_table

MAIL_COLUMNS = ["mailbox_id", "message_id", "thread_id", "label_ids", "internal_date", "raw", "payload"]
# What resolving a message's copies needs: the key, the order and the content.
COPY_COLUMNS = ["mailbox_id", "message_id", "internal_date", "raw", "payload"]
TRANSACTION_COLUMNS = [
    "id", "mailbox_id", "message_id", "transaction_type", "amount", "transaction_date", "description",
    "updated_at", "pipeline_source",
]


def _mail(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "mail_messages", columns)


def _as_of(as_of: str):
    return F.lit(as_of).cast("timestamp")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject, content type and body text of every distinct exported message."""
    return M.decode_messages(_mail(spark, tables_dir, COPY_COLUMNS))


def route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message labelled card, transfer, deposit or other."""
    return M.route_alerts(_mail(spark, tables_dir, COPY_COLUMNS))


def received_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt time of each distinct message from its first Received header."""
    return M.received_times(_mail(spark, tables_dir, COPY_COLUMNS))


def card_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, date and merchant of each card alert."""
    return M.card_charges(_mail(spark, tables_dir, COPY_COLUMNS))


def transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, recipient, memo and receipt day of each sent-transfer receipt."""
    return M.transfers(_mail(spark, tables_dir, COPY_COLUMNS))


def deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, date and sender of each direct-deposit receipt."""
    return M.deposits(_mail(spark, tables_dir, COPY_COLUMNS))


def extract_transactions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ledger-shaped transaction rows of every alert whose fields all extract."""
    return M.extract_transactions(_mail(spark, tables_dir, MAIL_COLUMNS), _as_of(as_of))


def import_mail_files(
    spark: SparkSession,
    message_folder: str,
    archive_folder: str,
    message_name: str = MESSAGE_FILE,
    archive_name: str = ARCHIVE_FILE,
) -> DataFrame:
    """Decoded messages of exported files: single messages (``eml``) and whole mailboxes (``mbox``).

    Line breaks at the end of a body are left out, since files add their own.
    """
    use_utc(spark)
    sets = [
        ("eml", read_message_files(spark, message_folder, message_name)),
        ("mbox", read_mailbox_archives(spark, archive_folder, archive_name)),
    ]
    first, second = (
        M.decode_messages(rows).select(
            F.lit(source).alias("source"), *M.MESSAGE_KEY, "subject", "content_type",
            F.rtrim("body", F.lit("\r\n")).alias("body"),
        )
        for source, rows in sets
    )
    return first.unionByName(second)


def extract_by_alert_formats(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    formats: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Transactions of all messages that belong to one of a table of alert formats.

    ``formats`` is a table as :func:`billfold.operators.formats.write_formats` makes it; by
    default it holds the three alerts and forwarded ones.  Messages that lack a field go to a
    quarantine under ``out_dir`` with the format's name.
    """
    table = WITH_FORWARDED if formats is None else read_formats(formats)
    out_dir = out_dir or run_dir(spark, "alert-formats")
    found, incomplete = M.extract_by_formats(_mail(spark, tables_dir, COPY_COLUMNS), _as_of(as_of), table)
    write_table(incomplete, f"{out_dir}/quarantine")
    return found


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become transactions, with the reason."""
    return M.rejected_messages(_mail(spark, tables_dir, MAIL_COLUMNS))


def repeated_message_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages exported more than once, and whether their copies disagree."""
    return M.repeated_message_deliveries(_mail(spark, tables_dir, ["mailbox_id", "message_id", "label_ids", "raw"]))


def transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay-safe transaction id (UUIDv5) of every message id."""
    return M.transaction_ids(_mail(spark, tables_dir, ["message_id"]))


def payload_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body text of each structured message payload."""
    return M.payload_bodies(_mail(spark, tables_dir, COPY_COLUMNS))


def scan_mailbox(
    spark: SparkSession, tables_dir: str, labels: list[str] | None = None, match: str = "all"
) -> DataFrame:
    """Distinct messages carrying all (or any) of the labels, in every mailbox."""
    labels = DEFAULT_LABELS if labels is None else labels
    return MB.scan_mailbox(_mail(spark, tables_dir, ["mailbox_id", "message_id", "label_ids"]), labels, match)


def messages_since_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages at or after each mailbox's cursor message."""
    msgs = _mail(spark, tables_dir, COPY_COLUMNS)
    return MB.messages_since_cursor(msgs, read_table(spark, tables_dir, "message_cursors"))


def latest_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mailbox's most recently received message."""
    msgs = _mail(spark, tables_dir, COPY_COLUMNS)
    return MB.latest_message(M.received_times(msgs))


def latest_message_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest message cursor of each mailbox."""
    use_utc(spark)
    log = read_table(spark, tables_dir, "message_cursors")
    return MB.latest_cursor(log, "message_id").select("mailbox_id", "id", "message_id", "updated_at")


def latest_history_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest history cursor of each mailbox."""
    use_utc(spark)
    log = read_table(spark, tables_dir, "history_cursors")
    return MB.latest_cursor(log, "history_id").select("mailbox_id", "id", "history_id", "updated_at")


def append_to_log(log: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Write the cursor log with ``rows`` appended as a new table; return the appended rows.

    The appended rows are written first (their own folder) and the new log is
    the stored log plus that folder, so the rows are computed once.
    """
    appended = write_table(rows.select(*log.columns), f"{path}_appended")
    write_table(log.unionByName(appended), path)
    return appended


def _scan_receipts(msgs: DataFrame, cursors: DataFrame, labels: list[str]) -> DataFrame:
    """Receipt times of the labelled messages at or after each mailbox's cursor."""
    scanned = MB.scan_mailbox(msgs, labels, "all")
    receipts = M.received_times(msgs)
    times = MB.cursor_times(receipts, cursors)
    # Dealt by message, so that a later aggregation per mailbox does not tie a mailbox to one task.
    return MB.since_cursor(receipts.join(scanned, M.MESSAGE_KEY, "left_semi"), times).repartition(*M.MESSAGE_KEY)


def advance_message_cursor(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    labels: list[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append one cursor row per mailbox naming the newest message of its scan."""
    labels = DEFAULT_LABELS if labels is None else labels
    msgs = _mail(spark, tables_dir, MAIL_COLUMNS)
    log = read_table(spark, tables_dir, "message_cursors")
    rows = MB.new_cursor_rows(MB.cursor_candidates(_scan_receipts(msgs, log, labels), _as_of(as_of)), log)
    out_dir = out_dir or run_dir(spark, "message-cursors")
    return append_to_log(log, rows, f"{out_dir}/message_cursors")


def advance_history_cursor(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Append a history cursor per mailbox whose change log moved past the stored one."""
    use_utc(spark)
    history = read_table(spark, tables_dir, "mail_history", ["mailbox_id", "historyId"])
    log = read_table(spark, tables_dir, "history_cursors")
    rows = MB.new_cursor_rows(MB.history_cursor_rows(history, log, _as_of(as_of)), log)
    out_dir = out_dir or run_dir(spark, "history-cursors")
    return append_to_log(log, rows, f"{out_dir}/history_cursors")


def added_messages(spark: SparkSession, tables_dir: str, label: str = BANK_LABEL) -> DataFrame:
    """Messages added with the label after each mailbox's history cursor."""
    use_utc(spark)
    history = read_table(spark, tables_dir, "mail_history", ["mailbox_id", "history"])
    return MB.added_messages(history, read_table(spark, tables_dir, "history_cursors"), label)


def sync_mailbox_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported mail brought up to date with the change logs, so that label scans see today's mailbox.

    Messages that only the change logs name are not ``exported``: they are still to be fetched.
    """
    messages = _mail(spark, tables_dir, ["mailbox_id", "message_id", "label_ids"])
    return MB.synced_messages(messages, read_table(spark, tables_dir, "mail_history", ["mailbox_id", "history"]))


def attach_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full exported message for each id the change log lists."""
    listed = added_messages(spark, tables_dir).select(*M.MESSAGE_KEY).distinct()
    msgs = _mail(spark, tables_dir, ["mailbox_id", "message_id", "internal_date", "raw", "thread_id"])
    resolved = M.resolve_copies(msgs.join(listed, M.MESSAGE_KEY, "left_semi"), ["thread_id", "raw"])
    return resolved.select(*M.MESSAGE_KEY, "thread_id", "raw")


def mailbox_history_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded payload body of each message the change log lists as newly added."""
    listed = added_messages(spark, tables_dir).select(*M.MESSAGE_KEY).distinct()
    msgs = _mail(spark, tables_dir, COPY_COLUMNS)
    return M.payload_bodies(msgs.join(listed, M.MESSAGE_KEY, "left_semi"))


def _labelled_winners(msgs: DataFrame, labels: list[str]) -> DataFrame:
    """Winning copy of every message, flagged when any copy carries all labels."""
    flag = F.max(MB.has_labels(F.col("label_ids"), labels, "all"))
    return M.winning_copies(msgs, {"labelled": flag})


def ingest_mail_alerts(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    labels: list[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract new alert mail of every mailbox onto the transactions topic, then move cursors.

    The scan holds labelled messages at or after the mailbox's cursor message
    (or with no receipt time).  Records are written as JSON lines with nulls
    kept; rejected messages go to a quarantine with their reason; only after
    both are written is one cursor row per mailbox appended.
    """
    labels = DEFAULT_LABELS if labels is None else labels
    msgs = _mail(spark, tables_dir, MAIL_COLUMNS)
    log = read_table(spark, tables_dir, "message_cursors")
    out_dir = out_dir or run_dir(spark, "ingest")
    winners = _labelled_winners(msgs, labels)
    receipts = winners.select(*M.MESSAGE_KEY, first_received_at(F.col("headers")).alias("received_at"))
    outcomes = M.outcomes_of(winners.where("labelled").drop("labelled"))
    scanned = MB.since_cursor(outcomes, MB.cursor_times(receipts, log))
    scanned = write_table(scanned, f"{out_dir}/scan")
    records = M.transaction_rows(scanned, _as_of(as_of))
    write_topic(records, f"{out_dir}/transactions", TRANSACTION_COLUMNS)
    rejected = scanned.where(F.col("reject_reason").isNotNull()).select(
        *M.MESSAGE_KEY, F.col("reject_reason").alias("reason")
    )
    write_table(rejected, f"{out_dir}/quarantine")
    cursor_rows = MB.new_cursor_rows(MB.cursor_candidates(scanned, _as_of(as_of)), log)
    append_to_log(log, cursor_rows, f"{out_dir}/message_cursors")
    return records


def incremental_ingest_rounds(spark: SparkSession, tables_dir: str, labels: list[str] | None = None) -> DataFrame:
    """Replay monthly cursor-based ingestion through 2024; first round per transaction.

    One aggregation gives each message's winning copy and the first round in
    which a copy carrying the labels is seen; only messages seen in some round
    are decoded.
    """
    labels = DEFAULT_LABELS if labels is None else labels
    msgs = _mail(spark, tables_dir, MAIL_COLUMNS)
    seen_round = F.when(MB.has_labels(F.col("label_ids"), labels, "all"), MB.month_round(F.col("internal_date")))
    winners = M.winning_copies(msgs, {"first_round": F.min(seen_round)})
    outcomes = M.outcomes_of(winners.where(F.col("first_round").isNotNull()))
    # Every scanned message moves its mailbox's cursor, transaction or not.  The small
    # table feeds both the per-round maxima and the final join; checkpointing it keeps
    # decoding from running twice.
    shared_dir(spark)
    seen = outcomes.select(*M.MESSAGE_KEY, "first_round", "received_at", "is_transaction").checkpoint()
    rounds = MB.first_scan_rounds(seen).where("is_transaction")
    return rounds.select(*M.MESSAGE_KEY, uuid5_dns(F.col("message_id")).alias("id"), F.col("round").cast("int"))


def mail_to_ledger(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Insert every extracted transaction into the stored ledger; duplicates refused.

    Each extracted row is an insert carrying all extracted columns; category
    and category_ml are absent, so new rows hold null there.  Changes of one id
    (one message id exported into several mailboxes) apply in mailbox order.
    """
    msgs = _mail(spark, tables_dir, MAIL_COLUMNS)
    ledger = read_table(spark, tables_dir, "ledger").select(*LEDGER_COLUMNS)
    extracted = M.extract_transactions(msgs, _as_of(as_of))
    carried = ["id", "message_id", "transaction_type", "amount", "transaction_date", "description", "updated_at",
               "pipeline_source"]
    changes = extracted.select(
        F.col("mailbox_id").alias("seq"),
        "id", "message_id", "transaction_type", "amount",
        parse_long_date(F.col("transaction_date")).alias("transaction_date"),
        "description",
        F.lit(None).cast("string").alias("category_ml"),
        F.lit(None).cast("string").alias("category"),
        "updated_at", "pipeline_source",
        F.array(*[F.lit(c) for c in sorted(carried)]).alias("present"),
    )
    # The merge reads its changes twice (first change per id, then the fold);
    # checkpointing the small change table keeps decoding from running twice.
    shared_dir(spark)
    _, merged = merge.insert_records(ledger, changes.checkpoint())
    out_dir = out_dir or run_dir(spark, "ledger")
    return write_table(merged, f"{out_dir}/ledger")


def mail_topic_records(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Extracted transactions as the JSON records the topic carries; nobody has given a category yet."""
    rows = M.extract_transactions(_mail(spark, tables_dir, COPY_COLUMNS), _as_of(as_of)).withColumn(
        "category", F.lit(None).cast("string")
    )
    keys = ["id", "message_id", "transaction_type", "amount", "transaction_date", "description", "category",
            "updated_at", "pipeline_source"]
    return rows.select(*M.MESSAGE_KEY, record_json(rows, keys).alias("value"))
