"""Jobs over the transaction topics and the keyed ledger.

Classified records are applied to the stored ledger in arrival order (``seq``):
email records are insert-only, so a replayed alert never overwrites a
corrected category, and every other record upserts.  The merged ledger is
written as a new Parquet table; the stored one is never modified in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import LEDGER_COLUMNS, run_dir, use_utc
from billfold.operators import audit as A
from billfold.operators import merge
from billfold.operators import review as R
from billfold.sources import feed as FD
from billfold.sources.sinks import transaction_records, write_table
from billfold.sources.tables import read_table

CLASSIFIED = "classified_transactions"


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "transaction_feed", ["seq", "topic", "value"])


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger").select(*LEDGER_COLUMNS)


def read_transaction_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable topic records as change rows, noting the keys each carried."""
    return FD.read_transaction_feed(_feed(spark, tables_dir))


def bad_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that cannot be read as change rows, with the reason."""
    return FD.bad_feed_records(_feed(spark, tables_dir))


def conform_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows with amounts, dates and update times cast to ledger types."""
    return FD.conform_transactions(_feed(spark, tables_dir))


def write_transaction_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows encoded as JSON transaction messages, null keys kept."""
    use_utc(spark)
    return transaction_records(_ledger(spark, tables_dir))


def classification_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wake-up event per classified record: its id and the model's prediction."""
    rows = FD.read_transaction_feed(_feed(spark, tables_dir)).where(F.col("topic") == CLASSIFIED)
    return rows.select("seq", F.col("id").alias("transaction_id"), F.col("category_ml").alias("category"))


def default_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user's category, else the model's guess, for each classified record."""
    rows = FD.read_transaction_feed(_feed(spark, tables_dir)).where(F.col("topic") == CLASSIFIED)
    return rows.select("seq", "id", "category_ml", R.category_or_guess().alias("category"))


def _changes(spark: SparkSession, tables_dir: str, upto_seq: int | None = None) -> DataFrame:
    changes = FD.accepted_changes(_feed(spark, tables_dir), CLASSIFIED)
    return changes if upto_seq is None else changes.where(F.col("seq") <= F.lit(upto_seq))


def _status(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("seq", "id", "status")


def _write_ledger(spark: SparkSession, merged: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    out_dir = out_dir or run_dir(spark, name)
    return write_table(merged.select(*LEDGER_COLUMNS), f"{out_dir}/ledger")


def insert_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Treat every classified record as an insert; status per record."""
    outcomes, merged = merge.insert_records(_ledger(spark, tables_dir), _changes(spark, tables_dir))
    _write_ledger(spark, merged, out_dir, "insert-records")
    return _status(outcomes)


def update_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Treat every classified record as an update of its present columns."""
    outcomes, merged = merge.update_records(_ledger(spark, tables_dir), _changes(spark, tables_dir))
    _write_ledger(spark, merged, out_dir, "update-records")
    return _status(outcomes)


def upsert_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Treat every classified record as an upsert; inserted or updated."""
    outcomes, merged = merge.upsert_records(_ledger(spark, tables_dir), _changes(spark, tables_dir))
    _write_ledger(spark, merged, out_dir, "upsert-records")
    return _status(outcomes)


def apply_ledger_changes(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    sender: str = R.DEFAULT_SENDER,
    to: str = R.DEFAULT_RECIPIENT,
    form_url: str = R.DEFAULT_FORM_URL,
) -> DataFrame:
    """Apply classified records in arrival order and report each outcome.

    Writes the quarantine of unreadable and unconformable records, the merged
    ledger, one review request per inserted email record, and one review
    notification per request.
    """
    out_dir = out_dir or run_dir(spark, "apply-changes")
    feed = _feed(spark, tables_dir)
    write_table(FD.bad_feed_records(feed), f"{out_dir}/quarantine/unreadable")
    conformed = FD.with_conformed(FD.read_transaction_feed(feed).where(F.col("topic") == CLASSIFIED))
    write_table(
        conformed.where(F.col("reject_reason").isNotNull()).select("seq", "id", "reject_reason"),
        f"{out_dir}/quarantine/unconformable",
    )
    outcomes, merged = merge.apply_changes(_ledger(spark, tables_dir), _changes(spark, tables_dir))
    outcomes = write_table(outcomes, f"{out_dir}/outcomes")
    _write_ledger(spark, merged, out_dir, "apply-changes")
    requests = write_table(R.review_requests(outcomes), f"{out_dir}/outbox/review_requests")
    write_table(R.review_emails(requests, sender, to, form_url), f"{out_dir}/outbox/review_emails")
    return _status(outcomes)


def merged_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger after all classified records have been applied."""
    _, merged = merge.apply_changes(_ledger(spark, tables_dir), _changes(spark, tables_dir))
    return _write_ledger(spark, merged, out_dir, "merged-ledger")


def rebuild_ledger_from_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ledger rebuilt from an empty table by applying every classified record."""
    _, merged = merge.apply_changes(merge.empty_ledger(spark), _changes(spark, tables_dir))
    return _write_ledger(spark, merged, out_dir, "rebuilt-ledger")


def ledger_as_of_seq(spark: SparkSession, tables_dir: str, s: int | None = None) -> DataFrame:
    """The ledger as it stood after the classified records up to feed position ``s``.

    By default ``s`` is the median feed position, so half the records apply.
    """
    if s is None:
        feed = _feed(spark, tables_dir)
        s = feed.select(F.percentile_approx("seq", 0.5)).first()[0]
    _, merged = merge.apply_changes(_ledger(spark, tables_dir), _changes(spark, tables_dir, s))
    return merged.select(*LEDGER_COLUMNS)


def find_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose id any readable topic record names."""
    ids = FD.read_transaction_feed(_feed(spark, tables_dir)).select("id")
    return merge.find_records(_ledger(spark, tables_dir), ids)


def monthly_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money out and money in per calendar month and category of the merged ledger.

    The ledger is taken after all classified records are applied; amounts are
    summed as decimals so cents never drift.  Rows without a date or amount
    still count as transactions; their month or total is null.
    """
    _, merged = merge.apply_changes(_ledger(spark, tables_dir), _changes(spark, tables_dir))
    month = F.date_trunc("month", F.col("transaction_date")).alias("month")
    return merged.groupBy(month, "category", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("amount").try_cast("decimal(38,2)")).alias("total"),
    )


# Monthly spending per category, the caller's question used by default.
DEFAULT_LEDGER_SQL = """
SELECT date_trunc('MONTH', transaction_date) AS month,
       category,
       count(*) AS n,
       sum(try_cast(amount AS DECIMAL(38, 2))) AS total
FROM ledger
WHERE transaction_type = 'credit'
GROUP BY 1, 2
"""


def query_ledger_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_LEDGER_SQL) -> DataFrame:
    """Run SQL text over the ledger and the two cursor logs.

    The tables are registered as temporary views named ``ledger``,
    ``message_cursors`` and ``history_cursors``.
    """
    use_utc(spark)
    for name in ("ledger", "message_cursors", "history_cursors"):
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def double_logged_transactions(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Manual ledger entries that repeat a transaction already captured from mail."""
    use_utc(spark)
    return A.double_logged_transactions(_ledger(spark, tables_dir), days)
