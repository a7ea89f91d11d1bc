"""A Merkle tree over each group of records, and the proof of every record in it.

Records of a group are leaves in a fixed order.  Builders take aligned runs of leaves and
append every node to a log when it is complete, so a node comes right behind the subtree
below it.  The place of any node in a log then follows from its height, its number and
the count of leaves alone, and the siblings on the way from a leaf to the root are read
from their places, with no pointers and no search.  The roots of the runs are the leaves
of the next tier, until one node is left: no task ever holds more than one run.

A node is the SHA-256, in lower-case hex, of the digests below it written in a row; one
that is left over at the end of its level is hashed alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.components import saved
from billfold.operators.model import with_global_index

# Leaves of a run are two to this power.
RUN_HEIGHT = 10
HEX = 64

# What stands beside a node on its way to the root: the sibling's digest and whether it
# comes first.  Both are null where a node has no sibling.
STEPS = "array<struct<sibling:string,first:boolean>>"

# Groups up to this number are sent to every task; more are joined by a shuffle.
FEW_GROUPS = 100_000


def record_digest(*values: Column | str) -> Column:
    """SHA-256 of the values in a row, each as its UTF-8 length, a colon and its text; null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def height_of(leaves: int) -> int:
    """Levels above ``leaves`` leaves until one node is left."""
    return (leaves - 1).bit_length()


def completion_log(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def complete(digest: str, level: int) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if len(waiting[level]) == 2 and level < height:
            close(level)

    def close(level: int) -> None:
        joined = "".join(waiting[level])
        waiting[level] = []
        complete(hashlib.sha256(joined.encode()).hexdigest(), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def log_position(number: np.ndarray, level: int, leaves: int) -> np.ndarray:
    """Where node ``number`` of ``level`` stands in the log over ``leaves`` leaves.

    Before it stand the complete subtrees to its left, 2 x leaves - (ones in the binary
    number) nodes in all, and the rest of its own subtree: what its leaves need on each level.
    """
    below = np.minimum(leaves, (number + 1) << level) - (number << level)
    own = sum(-(-below // (1 << k)) for k in range(level + 1))
    return (number << (level + 1)) - np.bitwise_count(number) + own - 1


def _run_height(run: int, leaves: int, run_height: int) -> int:
    """A group's only run stops at its root; every run of several reaches full height."""
    return run_height if run else min(run_height, height_of(leaves))


def _build(run_height: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, members = batch.column("run").to_pylist(), batch.column("members").to_pylist()
            logs = [
                completion_log([m["digest"] for m in own], _run_height(run, len(own), run_height))
                for run, own in zip(runs, members, strict=True)
            ]
            joined, roots = ["".join(log) for log in logs], [log[-1] for log in logs]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(joined, pa.string()), pa.array(roots, pa.string())],
                ["tree", "run", "members", "log", "root"],
            )

    return build


def siblings(log: str, leaves: int, height: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every leaf and level: the sibling's digest, whether there is one, and whether it comes first."""
    nodes = np.frombuffer(log.encode(), f"S{HEX}")
    leaf = np.arange(leaves)
    beside, there, first = (np.zeros((leaves, height), kind) for kind in (f"S{HEX}", bool, bool))
    for level in range(height):
        number = (leaf >> level) ^ 1
        there[:, level] = number << level < leaves
        first[:, level] = number < leaf >> level
        beside[:, level] = nodes[log_position(np.where(there[:, level], number, 0), level, leaves)]
    return beside, there, first


def _prove(run_height: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per leaf: its place, what it carries, and its steps to the root of all tiers."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                run, log = batch.column("run")[i].as_py(), batch.column("log")[i].as_py()
                members, above = batch.column("members")[i].values, batch.column("above")[i].as_py() or []
                n = len(members)
                beside, there, first = siblings(log, n, _run_height(run, n, run_height))
                # The steps above the run's root are the same for all its leaves.
                upper = [
                    np.array([s["sibling"] or "" for s in above], f"S{HEX}"),
                    np.array([s["sibling"] is not None for s in above], bool),
                    np.array([bool(s["first"]) for s in above], bool),
                ]
                beside, there, first = (
                    np.hstack([own, np.tile(shared, (n, 1))])
                    for own, shared in zip((beside, there, first), upper, strict=True)
                )
                missing, steps = ~there.ravel(), beside.shape[1]
                digests = pa.array(beside.ravel().astype(str), pa.string(), mask=missing)
                step = pa.StructArray.from_arrays(
                    [digests, pa.array(first.ravel(), mask=missing)], ["sibling", "first"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("tree").take(pa.array([i] * n)),
                        pa.array((run << run_height) + np.arange(n)),
                        members,
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * steps), step),
                        batch.column("whole").take(pa.array([i] * n)),
                    ],
                    ["tree", "position", "member", "steps", "root"],
                )

    return prove


def prove_leaves(leaves: DataFrame, run_height: int = RUN_HEIGHT) -> DataFrame:
    """(tree, position, member, steps, root) for leaves given as (tree, position, member).

    ``member`` is a struct with a ``digest``; positions of a tree run from 0 without gaps.
    """
    member = leaves.schema["member"].dataType.simpleString()
    tree = leaves.schema["tree"].dataType.simpleString()
    tiers, level = [], leaves
    while True:
        runs = level.groupBy("tree", F.shiftright("position", run_height).alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("position", "member"))).alias("found")
        )
        kind = member if level is leaves else "struct<digest:string>"
        built = saved(
            runs.select("tree", "run", F.transform("found", lambda m: m["member"]).alias("members")).mapInArrow(
                _build(run_height), f"tree {tree}, run bigint, members array<{kind}>, log string, root string"
            )
        )
        tiers.append((built, kind))
        if not built.agg(F.max("run")).first()[0]:
            break
        root = F.struct(F.col("root").alias("digest")).alias("member")
        level = built.select("tree", F.col("run").alias("position"), root)
        # A tree whose only run is complete needs no further tier; more tiers would hash its root again.
        several = built.where("run > 0").select("tree").distinct()
        level = level.join(several, level["tree"].eqNullSafe(several["tree"]), "left_semi")

    above = None
    for built, kind in reversed(tiers):
        if above is None:
            placed = built.withColumns({"above": F.lit(None).cast(STEPS), "whole": F.col("root")})
        else:
            upper = above.select(
                F.col("tree").alias("_tree"), F.col("position").alias("_run"),
                F.col("steps").alias("above"), F.col("root").alias("_root"),
            )
            here = built["tree"].eqNullSafe(upper["_tree"]) & (built["run"] == upper["_run"])
            placed = built.join(upper, here, "left").withColumn("whole", F.coalesce("_root", "root"))
        above = placed.select("tree", "run", "members", "log", "above", "whole").mapInArrow(
            _prove(run_height), f"tree {tree}, position bigint, member {kind}, steps {STEPS}, root string"
        )
    return above


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with what ``groups`` says of their ``tree``; its column ``group`` may be null."""
    few = groups.count() <= FEW_GROUPS
    return rows.join(F.broadcast(groups) if few else groups, rows["tree"].eqNullSafe(groups["group"]))


def dataset_manifest(
    records: DataFrame, digest: Column, *, group_col: str, order_col: str, carry: list[str] | None = None
) -> DataFrame:
    """Every record's digest, the root of its group and of the dataset, and its proof.

    Returns ``carry`` (by default the order column), ``leaf``, ``subroot``, ``root`` and
    ``steps``, which lead from the leaf through its group's root to the dataset's.  Leaves
    of a group ascend by ``order_col``, those equal in it by digest; group roots ascend by
    the group's value, null first.  Every record is a leaf, repeated ones too, and a null in
    the order column sorts first.  An empty table gives no rows.
    """
    carry = carry or [order_col]
    rows = records.select(
        F.col(group_col).alias("tree"), F.col(order_col).alias("order"),
        digest.alias("digest"), F.struct(*carry).alias("carried"),
    )
    placed = with_global_index(rows, [F.col("tree"), F.col("order"), F.col("digest")], "index")
    starts = placed.groupBy(F.col("tree").alias("group")).agg(F.min("index").alias("start"))
    leaves = _with_group(placed, starts).select(
        "tree", (F.col("index") - F.col("start")).alias("position"), F.struct("digest", "carried").alias("member")
    )
    proven = saved(prove_leaves(leaves))
    subroots = proven.where("position = 0").select(F.col("tree").alias("group"), "root")
    ordered = with_global_index(subroots, [F.col("group")], "index")
    member = F.struct(F.col("root").alias("digest"), "group").alias("member")
    top = prove_leaves(ordered.select(F.lit(0).alias("tree"), F.col("index").alias("position"), member)).select(
        F.col("member.group").alias("group"), F.col("steps").alias("last"), F.col("root").alias("whole")
    )
    return _with_group(proven, saved(top)).select(
        "member.carried.*", F.col("member.digest").alias("leaf"),
        F.col("root").alias("subroot"), F.col("whole").alias("root"),
        F.concat("steps", "last").alias("steps"),
    )


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its steps; the leaf is untampered if it is the dataset's."""

    def climb(node: Column, step: Column) -> Column:
        behind = F.concat(node, F.coalesce(step["sibling"], F.lit("")))
        return F.sha2(F.when(step["first"], F.concat(step["sibling"], node)).otherwise(behind), 256)

    return F.aggregate(steps, leaf, climb)
