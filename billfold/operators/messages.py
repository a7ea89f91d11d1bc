"""Exported mail messages -> decoded text -> routed alerts -> transaction rows.

All functions take and return DataFrames.  The input ``messages`` has the
columns of the mail export: ``mailbox_id, message_id, thread_id, label_ids,
internal_date, raw, payload``.

A message may be exported more than once.  Copies of one
``(mailbox_id, message_id)`` count once and resolve to the copy with the
greatest ``internal_date``, then the greatest ``raw``.  Resolution is one hash
aggregation with map-side partial aggregation, so a mailbox holding a large
share of all mail does not concentrate in one task: the grouping key is the
message, not the mailbox.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.config import SOURCE_EMAIL
from billfold.functions.ids import uuid5_dns
from billfold.functions.mime import first_received_at, with_decoded_message
from billfold.operators.formats import ALERTS, CARD, DEPOSIT, TRANSFER, TRANSFER_RECIPIENT, AlertFormat
from billfold.operators.formats import by_format, extracted_fields, field, format_of

MESSAGE_KEY = ["mailbox_id", "message_id"]


def winning_copies(messages: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per message with ``raw`` and ``headers`` of its winning copy.

    The winner has the greatest ``internal_date``, then the greatest ``raw``.
    The aggregate combines copies on the map side before its one shuffle, and
    that shuffle carries ``raw`` anyway, so decoding happens after it: once per
    message, at full shuffle parallelism.  ``extra`` adds aggregates over all
    copies (for example whether any copy carries some labels).
    """
    best = F.max(F.struct("internal_date", "raw", F.col("payload.headers").alias("headers"))).alias("_w")
    aggs = [best, *[agg.alias(name) for name, agg in (extra or {}).items()]]
    out = messages.groupBy(*MESSAGE_KEY).agg(*aggs)
    return out.select(*MESSAGE_KEY, "_w.internal_date", "_w.raw", "_w.headers", *(extra or {}))


def winning_texts(messages: DataFrame) -> DataFrame:
    """``raw`` of every message's winning copy; headers are neither read nor shuffled."""
    best = messages.groupBy(*MESSAGE_KEY).agg(F.max(F.struct("internal_date", "raw")).alias("_w"))
    return best.select(*MESSAGE_KEY, "_w.raw")


def resolve_copies(per_copy: DataFrame, values: list[str]) -> DataFrame:
    """One row per message, taking ``values`` from its winning copy.

    For per-copy rows that are already small (no decoding needed).
    """
    best = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct("internal_date", "raw")).alias("_best")
    out = per_copy.groupBy(*MESSAGE_KEY).agg(best)
    return out.select(*MESSAGE_KEY, *[F.col("_best")[c].alias(c) for c in values])


def decoded(
    winners: DataFrame,
    with_receipt: bool = False,
    kinds: tuple[str, ...] | None = None,
    formats: Sequence[AlertFormat] = ALERTS,
) -> DataFrame:
    """Winning copies with decoded subject, content type, body and kind (the name of their format).

    With ``kinds`` only messages of those kinds get a body; routing needs the
    subject alone, so other mail is never split into parts.
    """
    rows = winners
    if with_receipt:
        rows = rows.withColumn("received_at", first_received_at(F.col("headers")))
    body_if = None if kinds is None else (lambda subject: format_of(subject, formats).isin(*kinds))
    out = with_decoded_message(rows, "raw", body_if=body_if)
    return out.withColumn("kind", format_of(F.col("subject"), formats))


def sealed(df: DataFrame) -> DataFrame:
    """``df`` passed through a one-row-per-row generator.

    Filters on the result stay above the generator.  Without it the optimizer
    would push them into the decoding projections below and repeat every
    decoding expression inside the filter condition.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Subject, top-level content type and body text of every distinct message."""
    return decoded(winning_texts(messages)).select(*MESSAGE_KEY, "decoded", "subject", "content_type", "body")


def route_alerts(messages: DataFrame) -> DataFrame:
    """Label every distinct message card, transfer, deposit or other."""
    return decoded(winning_copies(messages), kinds=()).select(*MESSAGE_KEY, "kind")


def winning_headers(messages: DataFrame) -> DataFrame:
    """``headers`` of every message's winning copy, without shuffling the raw texts.

    Most copies of a message have the same raw text, or another date, so the newest is
    known by its date and a hash of the text.  Only where the newest copies differ are the
    texts themselves compared.
    """
    text = F.xxhash64("raw")
    newest = messages.groupBy(*MESSAGE_KEY).agg(
        F.max(F.struct("internal_date", text.alias("text"), F.col("payload.headers").alias("headers"))).alias("most"),
        F.max(F.struct("internal_date", F.bitwise_not(text).alias("text"))).alias("least"),
    )
    alike = F.col("most.text") == F.bitwise_not(F.col("least.text"))
    differing = winning_copies(messages.join(newest.where(~alike).select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi"))
    return newest.where(alike).select(*MESSAGE_KEY, "most.headers").unionByName(differing.select(*MESSAGE_KEY, "headers"))


def received_times(messages: DataFrame) -> DataFrame:
    """Receipt time of every distinct message from its first Received header."""
    return winning_headers(messages).select(*MESSAGE_KEY, first_received_at(F.col("headers")).alias("received_at"))


def _alerts_of(messages: DataFrame, alert: AlertFormat, fields: list[str], **more: Column) -> DataFrame:
    """The named fields, and ``more``, of every distinct message of one format."""
    rows = decoded(winning_copies(messages), with_receipt=True, kinds=(alert.name,))
    found = extracted_fields(F.col("kind"), F.col("body"), F.col("received_at"), [alert]) | more
    found["amount"] = found["amount_text"].try_cast("double")
    picked = rows.select(*MESSAGE_KEY, "kind", *[found[name].alias(name) for name in fields])
    return sealed(picked).where(F.col("kind") == alert.name).drop("kind")


def card_charges(messages: DataFrame) -> DataFrame:
    """Amount, date and merchant of every distinct card alert."""
    return _alerts_of(messages, CARD, ["amount", "transaction_date", "description"])


def transfers(messages: DataFrame) -> DataFrame:
    """Amount, recipient, memo and receipt day of every distinct transfer receipt."""
    recipient = field(F.col("body"), TRANSFER_RECIPIENT)
    return _alerts_of(messages, TRANSFER, ["amount", "recipient", "description", "transaction_date"], recipient=recipient)


def deposits(messages: DataFrame) -> DataFrame:
    """Amount, date and sender of every distinct direct-deposit receipt."""
    return _alerts_of(messages, DEPOSIT, ["amount", "transaction_date", "description"])


def outcomes_of(winners: DataFrame, keep_raw: bool = False, formats: Sequence[AlertFormat] = ALERTS) -> DataFrame:
    """Kind, extracted fields and reject reason of each winning copy.

    ``reject_reason`` is null both for a message that becomes a transaction and
    for a decodable, subject-bearing message routed ``other``;
    ``is_transaction`` tells the two apart.  Other columns of ``winners``
    (besides headers, and raw unless ``keep_raw``) are kept.
    """
    names = tuple(f.name for f in formats)
    routed = decoded(winners, with_receipt=True, kinds=names, formats=formats)
    found = extracted_fields(F.col("kind"), F.col("body"), F.col("received_at"), formats)

    dropped = ("headers",) if keep_raw else ("raw", "headers")
    carried = [c for c in winners.columns if c not in dropped]
    fields = routed.select(
        *carried,
        "decoded",
        "subject",
        "kind",
        "received_at",
        *[value.alias(name) for name, value in found.items()],
    ).withColumn("amount", F.col("amount_text").try_cast("double"))
    alert = F.col("kind").isin(*names)
    by_receipt = F.col("kind").isin(*[f.name for f in formats if f.transaction_date is None])
    pattern_miss = F.col("amount").isNull() | F.col("description").isNull() | (
        ~by_receipt & F.col("transaction_date").isNull()
    )
    reason = (
        F.when(~F.col("decoded"), F.lit("undecodable"))
        .when(F.col("subject").isNull(), F.lit("no subject"))
        .when(alert & pattern_miss, F.lit("missing field"))
        .when(by_receipt & F.col("received_at").isNull(), F.lit("no receipt time"))
    )
    out = fields.select("*", reason.alias("reject_reason"), (alert & reason.isNull()).alias("is_transaction"))
    return sealed(out)


def extraction_outcomes(messages: DataFrame) -> DataFrame:
    """One row per distinct message with its extraction outcome."""
    return outcomes_of(winning_copies(messages))


def transaction_rows(
    outcomes: DataFrame,
    as_of: Column,
    amount_as_text: bool = False,
    formats: Sequence[AlertFormat] = ALERTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Ledger-shaped rows of the messages that became transactions.

    With ``amount_as_text`` the amount is the matched digits without commas
    (column ``amount_text``) instead of a double.  ``carry`` names columns to keep in front.
    """
    return outcomes.where(F.col("is_transaction")).select(
        *carry,
        uuid5_dns(F.col("message_id")).alias("id"),
        *MESSAGE_KEY,
        by_format(F.col("kind"), formats, lambda f: f.transaction_type, F.lit).alias("transaction_type"),
        "amount_text" if amount_as_text else "amount",
        "transaction_date",
        "description",
        as_of.cast("timestamp").alias("updated_at"),
        F.lit(SOURCE_EMAIL).alias("pipeline_source"),
    )


def extract_transactions(messages: DataFrame, as_of: Column) -> DataFrame:
    """Card charges, sent transfers and direct deposits as transaction rows."""
    return transaction_rows(extraction_outcomes(messages), as_of)


def extract_by_formats(messages: DataFrame, as_of: Column, formats: Sequence[AlertFormat]) -> tuple[DataFrame, DataFrame]:
    """``(transactions, incomplete)`` of the messages that belong to one of ``formats``.

    Both name the format; ``incomplete`` has the reason why a message gives no transaction.
    """
    outcomes = outcomes_of(winning_copies(messages), formats=formats)
    rows = transaction_rows(outcomes.withColumn("format", F.col("kind")), as_of, formats=formats, carry=["format"])
    missing = outcomes.where(F.col("kind").isin(*[f.name for f in formats]) & F.col("reject_reason").isNotNull())
    return rows, missing.select(F.col("kind").alias("format"), *MESSAGE_KEY, F.col("reject_reason").alias("reason"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that give no transaction although they are not plainly unrelated."""
    return extraction_outcomes(messages).where(F.col("reject_reason").isNotNull()).select(
        *MESSAGE_KEY, F.col("reject_reason").alias("reason")
    )


def transaction_ids(messages: DataFrame) -> DataFrame:
    """The replay-safe transaction id of every distinct message id."""
    return messages.select("message_id").distinct().select("message_id", uuid5_dns(F.col("message_id")).alias("id"))


def payload_bodies(messages: DataFrame) -> DataFrame:
    """Body text of the structured payload: top-level data, else the first part's."""
    data = F.coalesce(F.col("payload.body.data"), F.get(F.col("payload.parts"), 0)["body"]["data"])
    per_copy = messages.select(*MESSAGE_KEY, "internal_date", "raw", decode_urlsafe_text(data).alias("body"))
    return resolve_copies(per_copy, ["body"])


def decode_urlsafe_text(data: Column) -> Column:
    """URL-safe base64 text read as UTF-8; null when absent or undecodable."""
    kept = F.regexp_replace(data, r"[^A-Za-z0-9+/_=-]", "")
    valid = kept.rlike(r"^(?:[A-Za-z0-9+/_-]{4})*(?:[A-Za-z0-9+/_-]{2}==|[A-Za-z0-9+/_-]{3}=)?=*$")
    raw_bytes = F.when(valid, F.try_to_binary(F.regexp_replace(F.translate(kept, "-_", "+/"), "=", ""), F.lit("base64")))
    return F.try_validate_utf8(raw_bytes.cast("string"))


def repeated_message_deliveries(messages: DataFrame) -> DataFrame:
    """Messages exported more than once, and whether their copies disagree.

    Label sets compare ignoring order and repeats; a null list equals an empty
    one.  Copies differ when the least and greatest value in the group differ,
    so the aggregation holds two small values per message whatever the number
    of copies.  Raw texts are compared through their SHA-256 digests.
    """
    label_set = F.array_sort(F.array_distinct(F.coalesce(F.col("label_ids"), F.array().cast("array<string>"))))
    per_copy = messages.select(*MESSAGE_KEY, F.sha2(F.col("raw"), 256).alias("raw_digest"), label_set.alias("labels"))
    grouped = per_copy.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min("raw_digest") != F.max("raw_digest")).alias("raw_differs"),
        (F.min("labels") != F.max("labels")).alias("labels_differ"),
    )
    return grouped.where(F.col("copies") > 1)
