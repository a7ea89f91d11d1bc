"""The streaming jobs run over a folder of tables until everything is consumed.

Each run gets a fresh work folder (checkpoint and outputs) in the session's
checkpoint directory; pass ``work_dir`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billfold.config import DEFAULT_AS_OF, run_dir, use_utc
from billfold.operators import model as MD
from billfold.plans.model import _labelled, publish_model
from billfold.sources.tables import read_table, table_path
from billfold.streaming import dashboard, jobs


def ingest_mail_stream(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, work_dir: str | None = None
) -> DataFrame:
    """Mail ingestion as a stream; the distinct transaction records written."""
    work_dir = work_dir or run_dir(spark, "ingest-stream")
    return jobs.ingest_mail_stream(spark, table_path(tables_dir, "mail_messages"), work_dir, as_of)


def classify_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The transactions topic scored as a stream with the newest published model."""
    use_utc(spark)
    work_dir = work_dir or run_dir(spark, "classify-stream")
    model_dir = f"{work_dir}/models"
    publish_model(MD.fit_text_model(_labelled(spark, tables_dir)), model_dir)
    return jobs.classify_stream(spark, table_path(tables_dir, "transaction_feed"), model_dir, work_dir)


def ledger_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Classified records drained into the ledger as a stream; the resulting ledger."""
    use_utc(spark)
    work_dir = work_dir or run_dir(spark, "ledger-stream")
    ledger = read_table(spark, tables_dir, "ledger")
    return jobs.ledger_stream(spark, table_path(tables_dir, "transaction_feed"), ledger, work_dir)


def feedback_stream(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, work_dir: str | None = None
) -> DataFrame:
    """Form submissions turned into manual records and corrections as they arrive."""
    use_utc(spark)
    work_dir = work_dir or run_dir(spark, "feedback-stream")
    questions = read_table(spark, tables_dir, "form_questions")
    forms = read_table(spark, tables_dir, "review_forms")
    return jobs.feedback_stream(spark, table_path(tables_dir, "form_responses"), questions, forms, work_dir, as_of)


def live_dashboard(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Spending per day and category, and how often users kept the model's guess, as records and answers arrive."""
    use_utc(spark)
    work_dir = work_dir or run_dir(spark, "live-dashboard")
    ledger, feed, responses = (table_path(tables_dir, t) for t in ("ledger", "transaction_feed", "form_responses"))
    return dashboard.live_dashboard(spark, ledger, feed, responses, read_table(spark, tables_dir, "review_forms"), work_dir)
