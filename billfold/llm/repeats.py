"""Text that occurs more than once, found by windows of a fixed number of tokens.

A window is ``width`` consecutive tokens (bytes or words) of one document.  Its key is
the least hash among the short grams inside it, so equal windows have equal keys.
Neighbouring windows with one key form a path.  Where every path with a key has the
same content, whole paths are settled at once.  Paths that branch, sharing a key but not
all content, are cut into pieces of a few windows.  What all windows of a piece have in
common is the piece's key: unless it repeats, none of them does.  Only pieces that
branch again are taken apart into single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.arrays import (
    BYTE_VALUES, NOT_SPACE, Rolling, bound_batches, signed, sliding_min, text_blocks, union_length, word_hashes, words,
)
from billfold.llm.components import saved

NO_ID = -(2**63)
PATHS = "key long, content long, id long, start int, count int, again boolean, twice boolean"
PATH_COLUMNS = [c.split()[0] for c in PATHS.split(", ")]


@dataclass(frozen=True)
class Windows:
    """What a window is, and which of several equal ones count as repeated."""

    width: int
    gram: int
    by_word: bool
    keep_first: bool  # the first of equal windows (least id, then least start) is no repeat
    piece: int = 1  # windows in a piece; 1 takes branching paths apart at once

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A value per token, and each row's range of token numbers."""
        if not self.by_word:
            return BYTE_VALUES[data], offsets
        start, end, rows = words(data, offsets, NOT_SPACE)
        return word_hashes(data, start, end, BYTE_VALUES), rows


def _paths(kind: Windows) -> Callable:
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, offsets, data in text_blocks(batch.column(1)):
                values, rows = kind.tokens(data, offsets)
                rolling = Rolling(values)
                grams = rolling.windows(kind.gram)
                least = sliding_min(grams, kind.width - kind.gram + 1)
                row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[: len(least)]
                start = np.flatnonzero(np.arange(len(least)) + kind.width <= rows[row + 1])
                if not len(start):
                    continue
                key, row = least[start], row[start]
                same = (key[1:] == key[:-1]) & (row[1:] == row[:-1])
                head = np.flatnonzero(np.concatenate([[True], ~same]))
                # A key that stays although its gram has just left the window occurs twice in the path.
                twice = np.concatenate([same & (grams[start[:-1]] == key[:-1]), [False]])
                count = np.diff(np.append(head, len(start)))
                begin = start[head]
                content = signed(rolling.slices(begin, begin + count - 1 + kind.width))
                # The same path earlier in the same document.
                order = np.lexsort([begin, content, row[head]])
                again = np.zeros(len(head), bool)
                again[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (
                    row[head][order[1:]] == row[head][order[:-1]]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(signed(key[head])),
                        pa.array(content),
                        pa.array(ids[first + row[head]]),
                        pa.array((begin - rows[row[head]]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(again),
                        pa.array(np.logical_or.reduceat(twice, head)),
                    ],
                    PATH_COLUMNS,
                )

    return paths


def _listed(batch: pa.RecordBatch, first: int, rows: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(row, start, count) of the paths listed beside a block's texts, as far as they fit the text."""
    starts, counts = (batch.column(c).slice(first, len(rows) - 1) for c in (2, 3))
    row = np.repeat(np.arange(len(rows) - 1), starts.value_lengths().to_numpy())
    starts, counts = (x.flatten().to_numpy().astype(np.int64) for x in (starts, counts))
    fits = rows[row] + starts + counts - 1 + width <= rows[row + 1]
    return row[fits], starts[fits], counts[fits]


def _pieces(kind: Windows) -> Callable:
    """Rows (id, text, starts, counts) to the pieces of these paths, as rows like those of ``_paths``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = kind.width - kind.gram + 1
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, offsets, data in text_blocks(batch.column(1)):
                values, rows = kind.tokens(data, offsets)
                rolling = Rolling(values)
                grams = rolling.windows(kind.gram)
                row, start, count = _listed(batch, first, rows, kind.width)
                # The gram that gives a path its key lies in its last window; pieces are counted from there.
                last = rows[row] + start + count - 1
                anchor = np.concatenate(
                    [
                        last[i : i + 1024] + grams[last[i : i + 1024, None] + np.arange(reach)].argmin(axis=1)
                        for i in range(0, len(last), 1024)
                    ]
                    or [last]
                )
                nearest, farthest = (anchor - last) // kind.piece, (anchor - last + count - 1) // kind.piece
                many = farthest - nearest + 1
                path = np.repeat(np.arange(len(row)), many)
                number = np.repeat(nearest - np.cumsum(many) + many, many) + np.arange(len(path))
                core = anchor[path] - number * kind.piece  # start of the piece's last window, if the path has it
                low = np.maximum(core - kind.piece + 1, (last - count + 1)[path])
                high = np.minimum(core, last[path])
                key = rolling.slices(core, core - kind.piece + 1 + kind.width)
                content = rolling.slices(low, high + kind.width) + (core - low).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(signed(key)),
                        pa.array(signed(content)),
                        pa.array(ids[first + row[path]]),
                        pa.array((low - rows[row[path]]).astype(np.int32)),
                        pa.array((high - low + 1).astype(np.int32)),
                        pa.array(np.zeros(len(path), bool)),
                        pa.array(np.zeros(len(path), bool)),
                    ],
                    PATH_COLUMNS,
                )

    return pieces


def _repeats(kind: Windows, same: np.ndarray, sure: np.ndarray) -> np.ndarray:
    """Which of sorted windows are repeats; ``same`` marks those equal to the one before.

    ``sure`` marks windows that stand for equal ones already found elsewhere.
    """
    if kind.keep_first:
        return same
    return sure | same | np.append(same[1:], False)


def _single_windows(kind: Windows) -> Callable:
    """Rows (id, text, starts, counts) to the windows of these paths.

    Equal windows of one block are settled here, as rows with an ``end``; just one of
    them goes on, so a passage in very many documents stays a few rows.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = kind.width // 2
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, offsets, data in text_blocks(batch.column(1)):
                values, rows = kind.tokens(data, offsets)
                halves = Rolling(values).windows(half)
                path_row, starts, counts = _listed(batch, first, rows, kind.width)
                row = np.repeat(path_row, counts)
                begin = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(len(row))
                at = begin + rows[row]
                lead, rest, owner = halves[at], halves[at + kind.width - half], ids[first + row]
                order = np.lexsort([begin, owner, rest, lead])
                lead, rest, owner, begin, row = (x[order] for x in (lead, rest, owner, begin, row))
                same = np.concatenate([[False], (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])])[: len(lead)]
                found = _repeats(kind, same, np.zeros(len(same), bool))
                go_on = ~same
                # Maximal runs of windows already known to be repeats, by row.
                span = len(data) + kind.width + 1
                low, high = union_length(row[found] * span + begin[found], row[found] * span + begin[found] + kind.width)
                low_row = low // span
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([signed(lead[go_on]), low * 2654435761])),
                        pa.array(np.concatenate([signed(rest[go_on]), low])),
                        pa.array(np.concatenate([owner[go_on], ids[first + low_row]])),
                        pa.array(np.concatenate([begin[go_on], low - low_row * span]).astype(np.int32)),
                        pa.array(np.concatenate([0 * begin[go_on], high - low_row * span]).astype(np.int32)),
                        pa.array(np.concatenate([found[go_on], np.zeros(len(low), bool)])),
                    ],
                    ["lead", "rest", "id", "start", "end", "sure"],
                )

    return single


def _compare(kind: Windows) -> Callable:
    """Sorted windows to the spans (id, start, end) of those with an equal neighbour."""

    def settle(rows: list[np.ndarray]) -> pa.RecordBatch:
        lead, rest, ids, start, end, sure = rows
        same = np.concatenate([[False], (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1]) & (end[1:] == 0)])[: len(lead)]
        known = end > 0
        found = _repeats(kind, same, sure)
        if not kind.keep_first:
            found &= ~sure  # reported where they were found
        found |= known
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array(start[found]), pa.array(np.where(known, end, start + kind.width)[found])],
            ["id", "start", "end"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held:
                rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            yield settle([x[:last] for x in rows])
            held = [x[last:] for x in rows]
        if held:
            yield settle(held)

    return compare


def _settle(paths: DataFrame, kind: Windows) -> DataFrame:
    """(id, start, count, state) of paths whose key repeats and which may hold repeats.

    State 0: every window is a repeat.  1: the key's paths differ.  2: a key occurs
    twice within one path, so that equal windows may lie in the same path.
    """
    keys = (
        paths.groupBy("key")
        .agg(
            F.count("*").alias("paths"), F.min("content").alias("least"), F.max("content").alias("most"),
            F.min("id").alias("first"), F.max("twice").alias("any_twice"),
        )
        .where("paths > 1 or any_twice")
        .select("key", "first", F.expr("if(any_twice, 2, int(least != most))").alias("state"))
    )
    repeat = (F.col("id") > F.col("first")) | F.col("again") if kind.keep_first else F.lit(True)
    return paths.join(keys, "key").where((F.col("state") > 0) | repeat).select("id", "start", "count", "state")


def with_repeats(
    docs: DataFrame, kind: Windows, id_col: str, text_col: str, deal: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """(id, text, starts, ends): for each document the spans of tokens that repeat.

    ``deal`` partitions single windows so that equal ones meet, by their column ``lead``.
    """
    bound_batches(docs.sparkSession)
    key: Column = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    texts = docs.select(key.alias("id"), F.col(text_col).alias("text"))

    def beside_text(paths: DataFrame) -> DataFrame:
        listed = paths.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("paths"))
        return texts.join(listed, "id").select("id", "text", "paths.start", "paths.count")

    shared = saved(_settle(texts.mapInArrow(_paths(kind), PATHS), kind))
    whole, branching = shared.where("state = 0"), shared.where("state > 0")
    if kind.piece > 1:
        pieces = _settle(beside_text(shared.where("state = 1")).mapInArrow(_pieces(kind), PATHS), kind)
        whole = whole.unionByName(pieces.where("state = 0"))
        branching = shared.where("state = 2").unionByName(pieces.where("state > 0"))
    windows = beside_text(branching).mapInArrow(
        _single_windows(kind), "lead long, rest long, id long, start int, end int, sure boolean"
    )
    spans = (
        deal(windows)
        .sortWithinPartitions("lead", "rest", "end", "id", "start")
        .mapInArrow(_compare(kind), "id long, start int, end int")
        .unionByName(whole.select("id", "start", (F.col("start") + F.col("count") + (kind.width - 1)).alias("end")))
    )
    found = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(found, "id", "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "text",
        F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"),
    )


def row_spans(starts: pa.Array, ends: pa.Array, row: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The merged spans of one row, cut to its length."""
    if not starts[row].is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high = (x[row].values.to_numpy().astype(np.int64) for x in (starts, ends))
    low, high = union_length(np.minimum(low, most), np.minimum(high, most))
    return low[high > low], high[high > low]
