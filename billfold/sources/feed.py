"""Records on the two transaction topics, read into change rows.

A topic record is a JSON object with the ledger's keys.  Records come from two
producers: email extraction writes numeric amounts and long dates, manual
entry writes amounts and dates as the user typed them.  The reader keeps every
value as text, notes which keys each record carried (an explicit null is a
value, an absent key is not) and sets unreadable records aside.

JSON is parsed once per record into a VARIANT; each key is then read from the
binary variant without re-parsing the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions.dates import parse_transaction_date, parse_update_time

# The keys a change row may carry, in ledger order.
CHANGE_KEYS = [
    "id",
    "message_id",
    "transaction_type",
    "amount",
    "transaction_date",
    "description",
    "category",
    "category_ml",
    "updated_at",
    "pipeline_source",
]

TEXT_KEYS = [k for k in CHANGE_KEYS if k != "amount"]

_NUMBER_TOKEN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def _number_as_written(value: Column, key: str) -> Column:
    """The literal text of a top-level numeric value of ``key`` in the JSON text.

    Numbers behind the key are quoted first, wherever they stand, because reading a
    number would normalise it; the path then picks the top-level one.
    """
    pattern = r'("' + key + r'"\s*:\s*)(' + _NUMBER_TOKEN + r")(?=\s*[,}])"
    return F.get_json_object(F.regexp_replace(value, pattern, '$1"$2"'), f"$.{key}")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed record with its parsed fields and a ``bad_reason`` (null if readable)."""
    parsed = feed.select("seq", "topic", "value", F.try_parse_json("value").alias("_v"))
    v = F.col("_v")
    is_object = F.col("_v").isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    id_type = _json_type(v, "id")
    bad = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~is_object, F.lit("malformed"))
        .when(F.coalesce(id_type != F.lit("STRING"), F.lit(True)), F.lit("no id"))
    )
    amount_type = _json_type(v, "amount")
    is_number = amount_type.startswith("DECIMAL") | amount_type.isin("BIGINT", "INT", "DOUBLE", "FLOAT")
    written = _number_as_written(F.col("value"), "amount")
    amount_text = (
        F.when(amount_type == "STRING", F.try_variant_get(v, "$.amount", "string"))
        .when(is_number, F.when(written != "", written).otherwise(F.try_variant_get(v, "$.amount", "string")))
    )
    keys = F.json_object_keys("value")
    present = F.array_sort(F.array_intersect(keys, F.array(*[F.lit(k) for k in CHANGE_KEYS])))
    return parsed.select(
        "seq",
        "topic",
        bad.alias("bad_reason"),
        *[F.try_variant_get(v, f"$.{k}", "string").alias(k) for k in ["id", "message_id", "transaction_type"]],
        amount_text.alias("amount_text"),
        *[
            F.try_variant_get(v, f"$.{k}", "string").alias(k)
            for k in ["transaction_date", "description", "category", "category_ml", "updated_at", "pipeline_source"]
        ],
        F.when(is_object, present).alias("present"),
    )


FEED_COLUMNS = [
    "seq", "topic", "id", "message_id", "transaction_type", "amount_text", "transaction_date", "description",
    "category", "category_ml", "updated_at", "pipeline_source", "present",
]


def read_transaction_feed(feed: DataFrame) -> DataFrame:
    """Readable records as change rows: text values plus the keys present."""
    return parse_feed(feed).where(F.col("bad_reason").isNull()).select(*FEED_COLUMNS)


def bad_feed_records(feed: DataFrame) -> DataFrame:
    """Records that cannot be read as change rows, with the reason."""
    return parse_feed(feed).where(F.col("bad_reason").isNotNull()).select(
        "seq", "topic", F.col("bad_reason").alias("reason")
    )


_DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def conform_amount(amount_text: Column) -> Column:
    """Text amount without thousands separators as a double; null if not a number."""
    plain = F.regexp_replace(amount_text, ",", "")
    return F.when(plain.rlike(_DECIMAL_TEXT), plain.try_cast("double"))


def with_conformed(changes: DataFrame) -> DataFrame:
    """Add ledger-typed ``amount``, ``transaction_date``, ``updated_at`` and ``reject_reason``.

    The text columns ``amount_text``, ``transaction_date`` and ``updated_at`` are
    replaced; a value that is present but does not parse gives a reason.
    """
    out = changes.withColumn("amount", conform_amount(F.col("amount_text")))
    out = out.withColumn("_date_text", F.col("transaction_date")).withColumn(
        "transaction_date", parse_transaction_date(F.col("_date_text"))
    )
    out = out.withColumn("_time_text", F.col("updated_at")).withColumn(
        "updated_at", parse_update_time(F.col("_time_text"))
    )
    reason = (
        F.when(F.col("amount_text").isNotNull() & F.col("amount").isNull(), F.lit("bad amount"))
        .when(F.col("_date_text").isNotNull() & F.col("transaction_date").isNull(), F.lit("bad date"))
        .when(F.col("_time_text").isNotNull() & F.col("updated_at").isNull(), F.lit("bad time"))
    )
    return out.withColumn("reject_reason", reason).drop("_date_text", "_time_text")


def conform_transactions(feed: DataFrame) -> DataFrame:
    """Feed change rows with amounts, dates and update times cast to ledger types."""
    return with_conformed(read_transaction_feed(feed)).select(
        "seq", "id", "amount", "transaction_date", "updated_at", "reject_reason"
    )


def accepted_changes(feed: DataFrame, topic: str = "classified_transactions") -> DataFrame:
    """Conformed change rows of one topic that parse cleanly, ready to merge."""
    rows = with_conformed(read_transaction_feed(feed).where(F.col("topic") == topic))
    return rows.where(F.col("reject_reason").isNull()).drop("reject_reason", "amount_text", "topic")
