"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

Two random permutations give a whole signature: the first spreads shingles over a
circle of slots, the second ranks the slots, and coordinate k of the signature is
the least rank after turning the circle by k.  The ranks one shingle contributes to
all coordinates therefore lie side by side in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.llm.arrays import (
    LOWERED_VALUES, NOT_SPACE, U64, Rolling, bound_batches, lists, mix, signed, text_blocks, word_hashes, words,
)
from billfold.llm.components import connected_components, in_block_pairs, saved

SLOTS = 1 << 20
COORDINATES = 100
# Members of one candidate group compared in one step; larger groups are split into pairs of such blocks.
BLOCK_DOCUMENTS = 256


def band_shape(similarity: float, missed: float = 1e-5) -> tuple[int, int]:
    """(bands, rows): the most selective split that misses a pair at ``similarity`` this rarely."""
    rows = max(
        (r for r in range(1, 11) if (1 - similarity**r) ** (COORDINATES // r) <= missed), default=1
    )
    return COORDINATES // rows, rows


def shingle_sets(column: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each row, one list per block of rows.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
    of fewer than ``width`` words is one shingle; one without words has none.
    """
    for _, offsets, data in text_blocks(column):
        start, end, rows = words(data, offsets, NOT_SPACE)
        rolling = Rolling(word_hashes(data, start, end, LOWERED_VALUES))
        windows = rolling.windows(width)
        sets = []
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if b - a >= width:
                sets.append(np.unique(windows[a : b - width + 1]))
            else:
                sets.append(rolling.slices(np.array([a]), np.array([b])) if b > a else windows[:0])
        yield sets


def _rank_view() -> np.ndarray:
    ranks = np.random.default_rng(11).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES]]), COORDINATES)


def signature(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The least rank of the set at every turn of the circle."""
    slots = (mix(shingles) >> U64(44)).astype(np.int64)
    least = ranks[slots[:4096]].min(axis=0)
    for i in range(4096, len(slots), 4096):
        least = np.minimum(least, ranks[slots[i : i + 4096]].min(axis=0))
    return least


def _describe(width: int, bands: int, rows: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _rank_view()
        factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | U64(1)
        numbers = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            first = 0
            for sets in shingle_sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets], np.int64)
                ends = np.cumsum(sizes)
                joined = np.concatenate(sets)
                digest = [signed(Rolling(joined, w).slices(ends - sizes, ends)) for w in (0, 1)]
                full = np.flatnonzero(sizes)
                signatures = np.array([signature(sets[i], ranks) for i in full], np.uint64).reshape(len(full), -1)
                cut = signatures[:, : bands * rows].reshape(len(full), bands, rows)
                hashes = mix((cut * factors).sum(axis=2, dtype=np.uint64) + numbers)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array(sizes),
                        *map(pa.array, digest),
                        lists(signed(hashes).ravel(), np.where(sizes > 0, bands, 0)),
                    ],
                    ["id", "n_shingles", "digest_a", "digest_b", "bands"],
                )
                first += len(sets)

    return describe


def link_sets(sets: list[np.ndarray], similarity_pct: int) -> np.ndarray:
    """For each set the position of the first set it is connected to by links.

    Sets link when 100 * intersection >= similarity_pct * union.  Grows one component
    at a time and compares its members only with sets that have no component yet.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    flags = np.zeros(int(codes.max()) + 1, np.int32)
    root = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        queue = [seed]
        while queue and (root < 0).any():
            own = codes[starts[(at := queue.pop())] : starts[at] + sizes[at]]
            flags[own] = 1
            shared = np.add.reduceat(flags[codes], starts)
            flags[own] = 0
            linked = (root < 0) & (100 * shared >= similarity_pct * (sizes + sizes[at] - shared))
            root[linked] = seed
            queue.extend(np.flatnonzero(linked).tolist())
    return root


def _link(width: int, similarity_pct: int):
    """Rows (group, id, text), sorted by group, to links (a, b) that connect what is linked."""

    def links(groups: np.ndarray, ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        bounds = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
        found = [
            ids[a + link_sets(sets[a:b], similarity_pct)]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
        ]
        roots = np.concatenate(found)
        return pa.RecordBatch.from_arrays([pa.array(ids[roots != ids]), pa.array(roots[roots != ids])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, ids, sets = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            ids = np.concatenate([ids, batch.column(1).to_numpy()])
            for some in shingle_sets(batch.column(2), width):
                sets += some
            done = int(np.searchsorted(groups == groups[-1:], True)) if len(groups) else 0
            if done:
                yield links(groups[:done], ids[:done], sets[:done])
                groups, ids, sets = groups[done:], ids[done:], sets[done:]
        if len(groups):
            yield links(groups, ids, sets)

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, similarity_pct: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Documents link when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``similarity_pct`` percent; a component is everything links
    reach, named by its least id, and that document is kept.

    Equal sets are one candidate.  Sets that agree on a signature band form candidate
    groups; within a group every link is confirmed on the full sets.  A group too large
    for one step is split into blocks and every pair of blocks is compared.

    Null and wordless texts have no shingles and link with nothing.  Rows that repeat an
    id belong to one component.  A null id stands for itself: its component id is null.
    Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    bands, rows = band_shape(similarity_pct / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = saved(
        texts.mapInArrow(
            _describe(width, bands, rows),
            "id long, n_shingles long, digest_a long, digest_b long, bands array<long>",
        )
    )
    filled = sets.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    distinct = filled.groupBy("digest_a", "digest_b").agg(F.min("id").alias("same"))
    banded = filled.join(distinct.select(F.col("same").alias("id")), "id", "left_semi").select(
        "id", F.explode("bands").alias("band")
    )
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    candidates = connected_components(
        banded.join(shared.where("least < most"), "band").select(F.col("id").alias("a"), F.col("least").alias("b"))
    )
    placed = in_block_pairs(candidates, "component", "node", BLOCK_DOCUMENTS).select(
        F.col("node").alias("id"), F.col("part").alias("group")
    )
    links = (
        texts.join(placed, "id")
        .select("group", "id", "text")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_link(width, similarity_pct), "a long, b long")
    )
    linked = connected_components(links).select(F.col("node").alias("same"), "component")
    classes = distinct.join(linked, "same", "left").select(
        "digest_a", "digest_b", F.coalesce("component", "same").alias("component_id")
    )
    return sets.join(
        classes.withColumn("filled", F.lit(True)),
        (sets.digest_a == classes.digest_a)
        & (sets.digest_b == classes.digest_b)
        & (sets.n_shingles > 0)
        & sets.id.isNotNull(),
        "left",
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id").eqNullSafe(F.col("id"))).alias("kept"),
    )
