"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors of a label again and again, each part at the middle of a
random direction of its own; vectors close to a split go to both sides.  Vectors that share a leaf of any
tree are compared exactly, and what links is joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.arrays import bound_batches, mix, signed
from billfold.llm.components import connected_components, in_block_pairs, saved

LEAF = 1000
SPILL = 0.5  # share of the typical distance of linked vectors that counts as close to a split
SAMPLE = 5000  # vectors of a node that place the splits of the next LEVELS levels under it
LEVELS = 4
TURNS = 8  # directions tried for a split
MOST = 0.8  # largest share of a node that one side of a split may take


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, label, values) to unit vectors; those without a direction are left out."""
    for batch in batches:
        rows = [
            (i, label, np.array(values, np.float64))
            for i, label, values in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        ]
        out = []
        for i, label, v in rows:
            top = np.abs(v).max(initial=0)  # scaled first, so that no square overflows or vanishes
            if np.isfinite(top) and top > 0:
                v = v / top
                out.append((i, label, len(v), (v / np.linalg.norm(v)).tobytes()))
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = [pa.int64(), pa.string(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "label", "size", "vector"]
        )


def _direction(node: int, turn: int, size: int) -> np.ndarray:
    """The ``turn``-th random direction of a node."""
    found = np.random.default_rng([node % 2**64, turn]).normal(size=size)
    return found / np.linalg.norm(found)


def _sides(vectors: np.ndarray, node: int, turn: int, middle: float, least: float) -> list[tuple[int, np.ndarray]]:
    """The two children of a node and which of its vectors each one takes.

    Linked vectors lie within some distance of each other; those nearer to the split than
    half of what that comes to along a random direction go to both sides.
    """
    size = vectors.shape[1]
    at = vectors @ _direction(node, turn, size) - middle
    close = SPILL * math.sqrt(max(2 - 2 * least, 0) / size)
    below, above = signed(mix(np.array([node], np.int64).view(np.uint64) + np.array([1, 2], np.uint64))).tolist()
    return [(below, at <= close), (above, at > -close)]


def _grow(least: float) -> Callable[[pa.Table], pa.Table]:
    """A sample of one node (node, members, vector) to the splits of the next levels under it."""

    def grow(sample: pa.Table) -> pa.Table:
        root, members = sample.column("node")[0].as_py(), sample.column("members")[0].as_py()
        vectors = np.stack([np.frombuffer(v) for v in sample.column("vector").to_pylist()])
        found, open_nodes = [], [(root, np.arange(len(vectors)), 0)]
        while open_nodes:
            node, mine, level = open_nodes.pop()
            if level == LEVELS or len(mine) * members <= LEAF * len(vectors):
                continue
            for turn in range(TURNS):
                middle = float(np.median(vectors[mine] @ _direction(node, turn, vectors.shape[1])))
                sides = _sides(vectors[mine], node, turn, middle, least)
                if max(taken.sum() for _, taken in sides) <= MOST * len(mine):
                    found.append((node, turn, middle))
                    open_nodes += [(child, mine[taken], level + 1) for child, taken in sides]
                    break
        columns = list(zip(*found, strict=True)) or [()] * 3
        types = [pa.int64(), pa.int32(), pa.float64()]
        lists = [pa.array([list(c)], pa.list_(t)) for c, t in zip(columns, types, strict=True)]
        return pa.Table.from_arrays([pa.array([root]), *lists], ["node", "nodes", "turns", "middles"])

    return grow


def _part(least: float) -> Callable:
    """Rows (id, node, nodes, turns, middles, vector) to one row per node that a vector falls to.

    ``final`` tells nodes that no split divides.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, roots = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.argsort(roots, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
                if not len(rows):
                    continue
                root, nodes, turns, middles = (batch.column(c)[int(rows[0])].as_py() for c in range(1, 5))
                splits = dict(zip(nodes, zip(turns, middles, strict=True), strict=True))
                vectors = np.stack([np.frombuffer(batch.column(5)[i].as_py()) for i in rows.tolist()])
                reached = [(root, np.arange(len(rows)))]
                while reached:
                    node, mine = reached.pop()
                    if node in splits and len(mine):
                        sides = _sides(vectors[mine], node, *splits[node], least)
                        reached += [(child, mine[taken]) for child, taken in sides]
                    else:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[rows[mine]]), pa.array(np.full(len(mine), node)),
                             pa.array(np.full(len(mine), not splits))],
                            ["id", "node", "final"],
                        )

    return part


def projection_forest(vectors: DataFrame, trees: int, least: float) -> DataFrame:
    """(id, leaf): the leaves of every tree that a vector falls to.

    ``vectors`` has ``id, label, size, vector``.  Every node has its own random direction and
    splits at the median of a sample of its own vectors.  Nodes still too large after some
    levels are split again in the next step, all of them at once.  A node that no direction
    divides well, because most of its vectors lie close together, stays one large leaf.
    """
    root = F.xxhash64("tree", "label", "size").alias("node")
    rows = vectors.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees)))).select(
        "id", root, F.lit(False).alias("final")
    )
    while True:
        large = rows.where("not final").groupBy("node").agg(F.count("*").alias("members"))
        large = saved(large.where(F.col("members") > 2 * LEAF))
        if large.isEmpty():
            return rows.select("id", F.col("node").alias("leaf"))
        drawn = F.pmod(F.xxhash64("id", "node"), F.lit(1 << 30)) < F.lit(SAMPLE << 30) / F.col("members")
        splits = saved(
            rows.join(large, "node").where(drawn).join(vectors.select("id", "vector"), "id")
            .select("node", "members", "vector")
            .groupBy("node")
            .applyInArrow(_grow(least), "node long, nodes array<long>, turns array<int>, middles array<double>")
        )
        parted = (
            rows.join(vectors.select("id", "vector"), "id").join(splits, "node")
            .select("id", "node", "nodes", "turns", "middles", "vector")
            .mapInArrow(_part(least), "id long, node long, final boolean")
        )
        rows = saved(rows.join(splits, "node", "left_anti").unionByName(parted))


def _by_part(work: Callable[..., list[np.ndarray]], names: list[str]) -> Callable:
    """Run ``work(ids, sides, copies, vectors)`` on each part of rows that are sorted by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish(some: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(some).combine_chunks()
            part, ids, sides, copies = (table.column(c).to_numpy() for c in range(4))
            bounds = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                vectors = np.stack([np.frombuffer(v) for v in table.column(4)[a:b].to_pylist()])
                found = work(ids[a:b], sides[a:b], copies[a:b], vectors)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names)

        for batch in batches:
            if not len(batch):
                continue
            part = batch.column(0).to_numpy()
            cut = int(np.searchsorted(part, part[-1]))
            if cut or (held and held[0].column(0)[0].as_py() != part[0]):
                yield from finish([*held, batch.slice(0, cut)] if cut else held)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from finish(held)

    return run


def _links(least: float) -> Callable:
    """Links (a, b) that connect the vectors of a part as all their links would."""

    def links(ids: np.ndarray, _: np.ndarray, __: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
        linked = np.concatenate(
            [(vectors[i : i + 512] @ vectors.T >= least).sum(axis=1) > 1 for i in range(0, len(ids), 512)]
        )
        ids, vectors = ids[linked], vectors[linked]
        root = np.full(len(ids), -1)
        for seed in range(len(ids)):
            if root[seed] >= 0:
                continue
            root[seed], queue = seed, [seed]
            while queue and len(rest := np.flatnonzero(root < 0)):
                near = rest[vectors[rest] @ vectors[queue.pop()] >= least]
                root[near] = seed
                queue += near.tolist()
        return [ids[root != np.arange(len(ids))], ids[root[root != np.arange(len(ids))]]]

    return links


def _counts(least: float) -> Callable:
    """How many vectors, copies included, each one links with across the sides of a part."""

    def counts(ids: np.ndarray, sides: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
        total = np.zeros(len(ids), np.int64)
        for i in range(0, len(ids), 512):
            near = vectors[i : i + 512] @ vectors.T >= least
            if sides[0] >= 0:
                near &= sides[i : i + 512, None] != sides
            total[i : i + 512] = near @ copies.astype(np.float64)
        return [ids, total]

    return counts


def near_duplicate_vectors(
    rows: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    least: float = 0.93, missed: float = 1e-3,
) -> DataFrame:
    """(id, n_links, component_id, kept) for every vector.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``least``.  ``n_links`` counts direct links, ``component_id`` is the least id that links
    reach, and that vector is kept.  The number of trees follows the depth, so that about
    ``missed`` of the linked pairs share no leaf; pairs within a component are all counted.

    Vectors that are null, empty, zero or hold a null or a non-finite value link with
    nothing, nor do vectors of different length.  Rows that repeat an id are one vector
    (the first in the order of their values).  A null id links with nothing.
    """
    bound_batches(rows.sparkSession)
    named = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("values"),
    )
    usable = named.where("id is not null and label is not null and size(values) > 0").where(
        ~F.exists("values", lambda x: x.isNull() | F.isnan(x))
    )
    # Equal vectors of one label are compared once.
    same = usable.select("id", F.xxhash64("label", "values").alias("a"), F.hash("values", "label").alias("b"))
    classes = same.groupBy("a", "b").agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies"))
    vectors = saved(
        usable.join(classes.select("id", "copies"), "id")
        .dropDuplicates(["id"])
        .select("id", "label", "values")
        .mapInArrow(_unit, "id long, label string, size int, vector binary")
        .join(classes.select("id", "copies"), "id")
    )
    most = vectors.groupBy("label").agg(F.count("*").alias("members")).agg(F.max("members")).first()[0] or 0
    deepest = math.ceil(math.log2(max(most / LEAF, 1)))
    # Chance that a linked pair parts at a split, and so shares no leaf of a tree.
    apart = math.acos(least) / math.pi * 0.75
    trees = math.ceil(math.log(missed) / math.log(max(1 - (1 - apart) ** deepest, 1e-9))) if deepest else 1
    leaves = projection_forest(vectors, trees, least)

    def compared(groups: DataFrame, group: str, work: Callable, names: list[str]) -> DataFrame:
        placed = in_block_pairs(groups, group, "id", LEAF * 2, disjoint=group == "component")
        return (
            placed.join(vectors.select("id", "copies", "vector"), "id")
            .select("part", "id", "side", "copies", "vector")
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(_by_part(work, names), ", ".join(f"{n} long" for n in names))
        )

    links = compared(leaves, "leaf", _links(least), ["a", "b"])
    components = saved(connected_components(links).select(F.col("node").alias("id"), "component"))
    counted = compared(components, "component", _counts(least), ["id", "near"]).groupBy("id").agg(
        F.sum("near").alias("near")
    )
    told = (
        classes.join(components, "id", "left")
        .join(counted, "id", "left")
        .join(vectors.select("id", F.lit(True).alias("compared")), "id", "left")
        .select(
            "a", "b", F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("near") - 1, F.when(F.col("compared"), F.col("copies") - 1), F.lit(0)).alias("n_links"),
            "compared",
        )
    )
    return (
        named.join(same.join(told, ["a", "b"]).dropDuplicates(["id"]), "id", "left")
        .withColumn("component_id", F.when(F.col("compared"), F.col("component_id")))
        .select(
            F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
        )
    )
