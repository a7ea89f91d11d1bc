"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.config import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so lost executors cannot lose it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _star(pairs: DataFrame, centre: str) -> DataFrame:
    """Hang every other end of a node's ``pairs`` on the least node it sees."""
    least = pairs.groupBy(centre).agg(F.min("other").alias("least"))
    return pairs.join(least, centre)


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) of every node with an edge; the component is its least node.

    Alternates the large-star and small-star steps: each hangs the neighbours of a
    node on the least of them, until every component is a star.  A step is one
    aggregation that combines before the shuffle and one join, so a node with very
    many neighbours is never gathered in one place.  Loops and null ends are ignored.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    edges = saved(
        edges.where(F.col(left) != F.col(right)).select(high.alias("high"), low.alias("low")).distinct()
    )
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = mark
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        large = (
            _star(both, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        small = _star(large, "node")
        edges = saved(
            small.select(F.col("node").alias("high"), F.col("least").alias("low"))
            .unionByName(
                small.where(F.col("other") != F.col("least")).select(
                    F.col("other").alias("high"), F.col("least").alias("low")
                )
            )
            .distinct()
        )


def in_block_pairs(members: DataFrame, group: str, member: str, size: int, *, disjoint: bool = False) -> DataFrame:
    """Who meets whom when all members of a group are to be compared: adds ``part`` and ``side``.

    A group of up to ``size`` members is one part.  A larger one is split into blocks,
    and each pair of blocks is a part, so that no task holds more than two blocks.
    ``side`` tells the two blocks of a part apart; it is -1 where a part is one block.
    With ``disjoint`` every block is also a part of its own, so that comparing only
    across sides elsewhere meets every pair exactly once.
    """
    blocks = F.ceil(F.col("members") / size)
    paired = (
        members.join(members.groupBy(group).agg(F.count("*").alias("members")), group)
        .withColumn("block", F.pmod(F.xxhash64(member), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    if not disjoint:
        paired = paired.where((F.col("other") != F.col("block")) | (F.col("members") <= size))
    return (
        paired.withColumn("part", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("side", F.when(F.col("other") == F.col("block"), -1).otherwise(F.col("block")).cast("long"))
        .drop("members", "block", "other")
    )
