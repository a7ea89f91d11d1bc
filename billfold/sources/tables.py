"""Reading the stored tables of a ledger deployment.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Readers
select only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
