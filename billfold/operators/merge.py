"""Keyed merges of change rows into the ledger, with row-by-row semantics.

A change row carries ``seq`` (its arrival order), ``id`` (the ledger key), the
ledger columns, and ``present``: the names of the columns the change actually
carried.  An explicit null in a present column overwrites; an absent column is
left alone.

Applying changes one by one in ``seq`` order gives, per change:

* insert -- accepted only if the id is in neither the stored ledger nor an
  earlier accepted change: ``inserted``, else ``failed to insert duplicate
  record`` and nothing changes;
* upsert -- always accepted: ``inserted`` for a new id, else ``updated``;
* update -- always accepted, always ``updated``; an unknown id gets a row that
  holds only the present columns.

The first change of a new id is always accepted, so "earlier accepted change"
reduces to "not the first change of its id".  That needs only the least
``seq`` per id, an aggregate that combines partially on the map side; no
window has to hold all changes of one id in one task, which matters when one
id is replayed far more often than others.  The merged value of each column is
the value of the last accepted change that carried it, else the stored one:
``max_by`` over ``seq`` per column, again a partial aggregate.  The result
joins the stored ledger once on ``id``.  The merged table needs no per-change
status at all (see :func:`merge_changes`), so it costs one aggregation and
one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import (
    LEDGER_COLUMNS,
    LEDGER_DDL,
    SOURCE_EMAIL,
    STATUS_DUPLICATE,
    STATUS_INSERTED,
    STATUS_UPDATED,
)

VALUE_COLUMNS = [c for c in LEDGER_COLUMNS if c != "id"]

INSERT, UPSERT, UPDATE = "insert", "upsert", "update"


def mode_by_source() -> Column:
    """Insert-only for email records, upsert for any other or missing source."""
    return F.when(F.col("pipeline_source") == F.lit(SOURCE_EMAIL), F.lit(INSERT)).otherwise(F.lit(UPSERT))


def classify_changes(ledger: DataFrame, changes: DataFrame, mode: Column) -> DataFrame:
    """Every change with its ``mode``, ``status`` and ``accepted`` flag."""
    rows = changes.where(F.col("id").isNotNull()).withColumn("_mode", mode)
    # The first change of each id not stored yet.  Joining it back on the change itself,
    # not just its id, spreads the changes of a much repeated id over all tasks.
    new = rows.groupBy("id").agg(F.min("seq").alias("seq")).join(ledger.select("id"), "id", "left_anti")
    marked = rows.join(new.withColumn("_new", F.lit(True)), ["id", "seq"], "left")
    seen = F.col("_new").isNull()
    status = (
        F.when(F.col("_mode") == INSERT, F.when(seen, F.lit(STATUS_DUPLICATE)).otherwise(F.lit(STATUS_INSERTED)))
        .when(F.col("_mode") == UPSERT, F.when(seen, F.lit(STATUS_UPDATED)).otherwise(F.lit(STATUS_INSERTED)))
        .otherwise(F.lit(STATUS_UPDATED))
    )
    return marked.withColumn("status", status).withColumn(
        "accepted", F.col("status") != F.lit(STATUS_DUPLICATE)
    ).drop("_new").withColumnRenamed("_mode", "mode")


def merge_changes(ledger: DataFrame, changes: DataFrame, mode: Column) -> DataFrame:
    """The ledger after applying ``changes`` in ``seq`` order, in one aggregation and one join.

    Only an insert that is its id's first change can be accepted, and then
    only for an id not stored yet; every other insert is refused and every
    non-insert change is accepted.  So per id it is enough to know the first
    change (``min_by``) and, per column, the last non-insert change carrying it
    (``max_by``); both aggregate partially on the map side.  One full outer
    join with the stored ledger decides whether the first insert counts and
    which value is the latest.
    """
    rows = changes.where(F.col("id").isNotNull()).withColumn("_mode", mode)
    not_insert = F.col("_mode") != F.lit(INSERT)
    first = F.min_by(
        F.struct(F.col("seq"), (F.col("_mode") == F.lit(INSERT)).alias("insert"), F.col("present"),
                 *[F.col(c) for c in VALUE_COLUMNS]),
        F.col("seq"),
    ).alias("_first")
    later = [
        F.max_by(F.struct(F.col("seq"), F.col(c).alias("v")),
                 F.when(not_insert & F.array_contains("present", c), F.col("seq"))).alias(f"_later_{c}")
        for c in VALUE_COLUMNS
    ]
    folded = rows.groupBy("id").agg(first, *later)
    old = ledger.select("id", F.lit(True).alias("_stored"), *[F.col(c).alias(f"_old_{c}") for c in VALUE_COLUMNS])
    joined = old.join(folded, "id", "full_outer")
    first_counts = F.col("_first.insert") & F.col("_stored").isNull()

    def value(c: str) -> Column:
        from_first = F.when(first_counts & F.array_contains(F.col("_first.present"), c), F.col("_first.seq"))
        later_seq = F.col(f"_later_{c}.seq")
        use_first = from_first.isNotNull() & (later_seq.isNull() | (from_first > later_seq))
        return (
            F.when(use_first, F.col("_first")[c])
            .when(later_seq.isNotNull(), F.col(f"_later_{c}.v"))
            .otherwise(F.col(f"_old_{c}"))
        )

    return joined.select("id", *[value(c).alias(c) for c in VALUE_COLUMNS])


def apply_changes(ledger: DataFrame, changes: DataFrame, mode: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply change rows in ``seq`` order; return ``(outcomes, merged_ledger)``.

    ``mode`` says how each change applies (``insert``, ``upsert`` or
    ``update``); by default email records insert and all others upsert.
    ``outcomes`` has one row per change: ``seq, id, status`` plus the change's
    columns, ``mode`` and ``accepted``.  Both results are lazy: a caller that
    needs only the merged ledger never computes per-change statuses.
    """
    if mode is None:
        mode = mode_by_source()
    ledger = ledger.select(*LEDGER_COLUMNS)
    return classify_changes(ledger, changes, mode), merge_changes(ledger, changes, mode)


def insert_records(ledger: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert-only merge: the first writer of a new id wins."""
    return apply_changes(ledger, changes, F.lit(INSERT))


def update_records(ledger: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite present columns by id; an unknown id adds a sparse row."""
    return apply_changes(ledger, changes, F.lit(UPDATE))


def upsert_records(ledger: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert new ids, update present columns of known ones."""
    return apply_changes(ledger, changes, F.lit(UPSERT))


def find_records(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Ledger rows whose id is one of ``ids.id``; unknown or repeated ids add nothing."""
    return ledger.join(ids.select("id").where(F.col("id").isNotNull()).distinct(), "id", "left_semi")


def empty_ledger(spark: SparkSession) -> DataFrame:
    """A ledger with no rows."""
    return spark.createDataFrame([], LEDGER_DDL)
