"""Fixed vocabularies and session settings shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# The nine transaction categories in model index order (label 0 .. 8).
CATEGORIES = [
    "Food",
    "Personal & Miscellaneous",
    "Savings & Investments",
    "Entertainment",
    "Education",
    "Living Expenses",
    "Transportation",
    "Healthcare",
    "Travel",
]

# The same nine categories in the order the review form lists them.
REVIEW_OPTIONS = [
    "Living Expenses",
    "Food",
    "Transportation",
    "Healthcare",
    "Savings & Investments",
    "Entertainment",
    "Education",
    "Travel",
    "Personal & Miscellaneous",
]

# Mail labels an alert must carry to be scanned: the inbox and the bank's label.
DEFAULT_LABELS = ["INBOX", "Label_7302214459"]
BANK_LABEL = "Label_7302214459"

# Values of pipeline_source, naming the job that produced a record.
SOURCE_EMAIL = "parse_email"
SOURCE_MANUAL = "log_transaction_form_submission"
SOURCE_CORRECTION = "process_transaction_categorization_form_submission"

# Mime type of a review form in the forms drive.
FORM_MIME_TYPE = "application/vnd.google-apps.form"

# Default processing time stamped on records when the caller gives none.
DEFAULT_AS_OF = "2024-02-01 00:00:00"

# Status strings reported per change by the keyed merges.
STATUS_INSERTED = "inserted"
STATUS_UPDATED = "updated"
STATUS_DUPLICATE = "failed to insert duplicate record"

LEDGER_COLUMNS = [
    "id",
    "message_id",
    "transaction_type",
    "amount",
    "transaction_date",
    "description",
    "category_ml",
    "category",
    "updated_at",
    "pipeline_source",
]

LEDGER_DDL = (
    "id STRING, message_id STRING, transaction_type STRING, amount DOUBLE, "
    "transaction_date TIMESTAMP, description STRING, category_ml STRING, "
    "category STRING, updated_at TIMESTAMP, pipeline_source STRING"
)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every stored instant in the ledger is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  A session
    without one gets a new folder beside the tables of its warehouse, which all
    executors share too.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
        sc.setCheckpointDir(folder)
    return folder


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under folder ``path``; empty if it does not exist."""
    fs, hpath = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared directory for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
