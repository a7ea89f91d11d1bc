"""Checks of the ledger against its sources: what is missing, and what is there twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.config import FORM_MIME_TYPE, SOURCE_EMAIL
from billfold.operators.review import form_requests, record_id_of

# Stages of a transaction on its way to the ledger, in order.
STAGES = ["mail", "transactions", "classified_transactions"]

# Parts that the rows of one amount are dealt into when they look up their match.
PARTS = 16


def lost_transactions(mail_ids: DataFrame, topic_records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids seen on the way to the ledger but not in it, with the last stage they reached.

    ``mail_ids`` has ``id``, ``topic_records`` has ``id``, ``topic`` and ``seq``.  Every
    sighting is one small row, and one aggregation that combines before its shuffle keeps the
    furthest of each id, so replays cost nothing.  Null ids and other topics are ignored.
    """
    stage = F.array_position(F.array(*map(F.lit, STAGES)), F.col("topic")).cast("int")
    no_seq = F.lit(None).cast("bigint").alias("seq")
    seen = (
        mail_ids.select("id", F.lit(1).alias("stage"), no_seq)
        .unionByName(topic_records.where(F.col("topic").isin(STAGES[1:])).select("id", stage.alias("stage"), "seq"))
        .unionByName(ledger.select("id", F.lit(len(STAGES) + 1).alias("stage"), no_seq))
    )
    furthest = seen.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct("stage", "seq")).alias("last"))
    return furthest.where(F.col("last.stage") <= len(STAGES)).select(
        "id",
        F.element_at(F.array(*map(F.lit, STAGES)), F.col("last.stage")).alias("last_stage"),
        F.col("last.seq").alias("last_seq"),
    )


def double_logged_transactions(ledger: DataFrame, days: int = 3) -> DataFrame:
    """Manual entries with a mail transaction of the same type and amount within ``days`` days.

    Returns id, mail_id (the nearest in days, then the least id), days_apart and matches.
    Mail rows are first counted per type, amount and day.  A window over those days, of
    which an amount has at most one per calendar day, finds all matches of a day at once,
    so rows are never paired, however common an amount is.
    """
    key = ["transaction_type", "amount", "day"]
    rows = ledger.where(F.col("transaction_type").isNotNull() & F.col("transaction_date").isNotNull()).where(
        F.col("amount").isNotNull() & ~F.isnan("amount")
    ).select("id", "message_id", "transaction_type", "amount", F.unix_date(F.to_date("transaction_date")).alias("day"))
    from_mail = F.col("message_id").isNotNull()
    per_day = rows.groupBy(*key).agg(
        F.count(F.when(from_mail, True)).alias("mails"), F.min(F.when(from_mail, F.col("id"))).alias("mail_id"),
        F.count(F.when(~from_mail, True)).alias("manual"),
    )
    near = Window.partitionBy("transaction_type", "amount").orderBy("day")
    mail = F.when(F.col("mails") > 0, F.struct("day", "mail_id"))
    around = per_day.select(
        *key, "manual",
        F.sum("mails").over(near.rangeBetween(-days, days)).alias("matches"),
        F.max(mail).over(near.rangeBetween(-days, 0)).alias("before"),
        F.min(mail).over(near.rangeBetween(0, days)).alias("after"),
    ).where("manual > 0 and matches > 0")

    def distance(side: str):
        apart = F.abs(F.col(f"{side}.day") - F.col("day")).alias("days_apart")
        return F.when(F.col(side).isNotNull(), F.struct(apart, F.col(f"{side}.mail_id").alias("mail_id")))

    nearest = around.select(*key, "matches", F.least(distance("before"), distance("after")).alias("nearest"))
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")
    return (
        rows.where(~from_mail).withColumn("part", part)
        .join(nearest.withColumn("part", F.explode(F.array(*map(F.lit, range(PARTS))))), [*key, "part"])
        .select("id", "nearest.mail_id", "nearest.days_apart", "matches")
    )


def missed_review_requests(ledger: DataFrame, forms: DataFrame) -> DataFrame:
    """Review requests for stored email transactions that no review form names."""
    asked = forms.where((F.col("mime_type") == FORM_MIME_TYPE) & F.col("prompt").isNotNull())
    named = asked.select(record_id_of(F.col("prompt")).alias("id")).where(F.col("id").isNotNull()).distinct()
    return form_requests(ledger.where(F.col("pipeline_source") == SOURCE_EMAIL).join(named, "id", "left_anti"))
