"""Writers: topic records as JSON text, tables as Parquet, outboxes.

Every writer returns the DataFrame read back from what it wrote, so the caller
continues from durable files: the lineage is cut there and a lost executor
recomputes nothing upstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.config import LEDGER_COLUMNS

# JSON options that keep null-valued keys instead of dropping them.
KEEP_NULLS = {"ignoreNullFields": "false"}


def record_json(df: DataFrame, columns: list[str]) -> Column:
    """One JSON object per row with exactly ``columns``; nulls appear as null.

    Timestamps are written ``yyyy-MM-dd HH:mm:ss`` in the session time zone.
    """
    opts = dict(KEEP_NULLS, timestampFormat="yyyy-MM-dd HH:mm:ss")
    return F.to_json(F.struct(*[F.col(c) for c in columns]), opts)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_topic(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Append rows as JSON text records (one per line) to a topic folder.

    Returns the written records as a ``value`` column.
    """
    df.select(record_json(df, columns).alias("value")).write.mode("append").text(path)
    return df.sparkSession.read.text(path)


def transaction_records(ledger: DataFrame) -> DataFrame:
    """Ledger rows encoded as JSON transaction messages with all ten keys."""
    return ledger.select("id", record_json(ledger, LEDGER_COLUMNS).alias("value"))
