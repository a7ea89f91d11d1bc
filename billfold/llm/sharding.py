"""Shards of nearly equal size, cut at sampled splitters of a sort key.

Records are ordered by a hash of their text and then by id, so that equal texts lie side
by side.  A size-weighted sample of keys gives the splitters of many small ranges; exact
sums per range then place every record, and a range across a shard boundary is cut there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billfold.llm.arrays import bound_batches
from billfold.llm.components import saved

RANGES_PER_SHARD = 32
RANGE_BYTES = 64 << 20  # a range holds about this much, until there are MOST_RANGES
MOST_RANGES = 20_000
KEYS_PER_RANGE = 20


def shard_by_size(
    docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``.

    Shards are runs of the sort order and differ in size by about one record.  Slots count
    from 0 without gaps in each shard.  A shard boundary may run through a group of equal
    texts, so one very common text cannot overfill a shard.

    Null texts have size 1.  Null and repeated ids are placed like any other row; records
    equal in id and text may swap slots.  The three columns replace any of their names.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    keyed = docs.drop("size", "shard", "slot").withColumns(
        {"size": size, "_key": F.xxhash64(text_col), "_tie": F.xxhash64(id_col)}
    )
    total = keyed.agg(F.sum("size")).first()[0] or 1
    ranges = max(shards * RANGES_PER_SHARD, min(total // RANGE_BYTES, MOST_RANGES))
    # Larger records are drawn more often: a record of an average range's size is always drawn.
    drawn = (
        keyed.select("size", "_key", "_tie")
        .where(F.rand(seed=17) < F.col("size") * (ranges * KEYS_PER_RANGE / total))
        .select("_key", "_tie", F.greatest("size", F.lit(total / (ranges * KEYS_PER_RANGE))).alias("weight"))
        .collect()
    )
    keys = np.array(sorted((r["_key"], r["_tie"], r["weight"]) for r in drawn), dtype="i8,i8,f8")
    reached = np.cumsum(keys["f2"])
    cuts = np.unique(np.searchsorted(reached, np.arange(1, ranges) * (reached[-1] / ranges if len(keys) else 0)))
    splitters = keys[cuts[cuts < len(keys)]][["f0", "f1"]].astype("i8,i8")

    def find_range(key: pa.Array, tie: pa.Array) -> pa.Array:
        wanted = np.empty(len(key), "i8,i8")
        wanted["f0"], wanted["f1"] = key.to_numpy(), tie.to_numpy()
        low = np.searchsorted(splitters["f0"], wanted["f0"])
        high = np.searchsorted(splitters["f0"], wanted["f0"], side="right")
        for i in np.flatnonzero(high > low):  # a splitter has this very key: the tie decides
            low[i] += np.searchsorted(splitters["f1"][low[i] : high[i]], wanted["f1"][i])
        return pa.array(low.astype(np.int32))

    ranged = keyed.withColumn("_range", arrow_udf(find_range, "int")("_key", "_tie"))
    sums = ranged.groupBy("_range").agg(F.sum("size").alias("bytes")).orderBy("_range").collect()
    before, starts = 0, []
    for r in sums:
        starts.append((r["_range"], before))
        before += r["bytes"]
    starts = spark.createDataFrame(starts, "_range int, _before long")
    order = Window.partitionBy("_range").orderBy("_key", "_tie")
    placed = (
        ranged.join(F.broadcast(starts), "_range")  # at most one row per range
        .withColumn("_sum", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(
            "shard",
            F.least(
                F.lit(shards - 1),
                F.floor((F.col("_before") + F.col("_sum") - (F.col("size") + 1) / 2) * shards / total),
            ).cast("int"),
        )
        .withColumn("_number", F.row_number().over(Window.partitionBy("_range", "shard").orderBy("_key", "_tie")))
    )
    placed = saved(placed)
    firsts = placed.groupBy("shard", "_range").agg(F.count("*").alias("rows"))
    firsts = firsts.withColumn(  # at most one row per range and shard boundary
        "_first",
        F.sum("rows").over(Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
        - F.col("rows"),
    ).drop("rows")
    return (
        placed.join(F.broadcast(firsts), ["shard", "_range"])
        .withColumn("slot", F.col("_first") + F.col("_number") - 1)
        .drop("_key", "_tie", "_range", "_before", "_sum", "_number", "_first")
    )
