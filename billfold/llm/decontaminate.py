"""Finding benchmark passages in training text with suffix arrays over text shards.

Each block of documents is a shard.  Its suffix array orders the positions at which a
benchmark passage could start; every benchmark suffix is binary-searched in it one
word at a time, which yields its longest verbatim match and all places of that match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billfold.llm.arrays import (
    LOWERED_VALUES, WORD_BYTES, Rolling, bound_batches, text_blocks, union_length, word_hashes, words,
)

WINDOW = 13
# Text of benchmark items held by a worker at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 8 << 20

FOUND = "struct<n_words: bigint, hits: array<int>, items: array<string>, longest: int>"


class Passages:
    """The word sequences of some benchmark items, ready to be searched for."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int):
        hashes, lengths = [], []
        for _, offsets, data in text_blocks(pa.array(texts or [""], pa.large_string())):
            start, end, rows = words(data, offsets, WORD_BYTES)
            hashes.append(word_hashes(data, start, end, LOWERED_VALUES))
            lengths.append(np.diff(rows))
        self.words, sizes = np.concatenate(hashes), np.concatenate(lengths)
        self.item_ids, self.window = item_ids, window
        self.vocabulary, self.codes = np.unique(self.words, return_inverse=True)
        # Suffixes that hold a whole window: one per window, or the item itself if it is shorter.
        item = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(item))
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = sizes[item] - (at - first)
        self.need = np.minimum(sizes[item], window)
        keep = left >= self.need
        self.suffix, self.item, self.need = at[keep], item[keep], self.need[keep]
        self.lead = int(self.need.min(initial=3))
        self.lead = min(self.lead, 3)
        self.leads = np.unique(Rolling(self.words).windows(self.lead)) if len(self.words) else self.words

    def search(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, words matched, item) of every occurrence of a window in a shard."""
        none = np.zeros(0, np.int64)
        if not len(self.suffix) or len(hashes) < self.lead:
            return none, none, none
        leads = Rolling(hashes).windows(self.lead)
        known = np.searchsorted(self.leads, leads)
        at = np.flatnonzero(self.leads[np.minimum(known, len(self.leads) - 1)] == leads)
        room = rows[np.searchsorted(rows, at, side="right")] - at  # words left in the document
        size = len(self.vocabulary)

        def codes(depth: int) -> np.ndarray:
            """The word ``depth`` places on, as its number in the vocabulary; ``size`` if none there."""
            word = hashes[np.minimum(at + depth, len(hashes) - 1)]
            code = np.minimum(np.searchsorted(self.vocabulary, word), size - 1)
            return np.where((room > depth) & (self.vocabulary[code] == word), code, size)

        columns = [codes(depth) for depth in range(self.window)]
        order = np.lexsort(columns[::-1])
        at, columns = at[order], [c[order] for c in columns]
        # Narrow each benchmark suffix's range in the suffix array by one more word at a time.
        live = np.arange(len(self.suffix))
        prefix = np.zeros(len(at), np.int64)  # rank of the first words of each position
        wanted = np.zeros(len(live), np.int64)
        found = []
        for depth in range(self.window):
            key = prefix * (size + 1) + columns[depth]
            sought = wanted * (size + 1) + self.codes[self.suffix[live] + depth]
            low, high = np.searchsorted(key, sought), np.searchsorted(key, sought, side="right")
            done = (high > low) & (self.need[live] == depth + 1)
            count = (high - low)[done]
            place = np.repeat(low[done] - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append((at[place], np.full(len(place), depth + 1), np.repeat(self.item[live[done]], count)))
            go_on = (high > low) & ~done
            live, low = live[go_on], low[go_on]
            if not len(live):
                break
            prefix = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            wanted = prefix[low]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _finder(passages):
    def find(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = passages.value
        for texts, before in parts:
            old_hits, old_items = before.field("hits"), before.field("items")
            out = []
            row = 0
            for _, offsets, data in text_blocks(texts):
                start, end, rows = words(data, offsets, WORD_BYTES)
                at, length, item = known.search(word_hashes(data, start, end, LOWERED_VALUES), rows)
                doc = np.searchsorted(rows, at, side="right") - 1
                order = np.argsort(doc, kind="stable")
                bounds = np.searchsorted(doc[order], np.arange(len(rows)))
                for i in range(len(rows) - 1):
                    mine = order[bounds[i] : bounds[i + 1]]
                    hits = np.array(old_hits[row].as_py() or [], np.int64).reshape(-1, 2)
                    a, b = union_length(
                        np.concatenate([hits[:, 0], at[mine] - rows[i]]),
                        np.concatenate([hits[:, 1], at[mine] + length[mine] - rows[i]]),
                    )
                    names = {known.item_ids[k] for k in np.unique(item[mine])} | set(old_items[row].as_py() or [])
                    out.append(
                        {
                            "n_words": int(rows[i + 1] - rows[i]),
                            "hits": np.stack([a, b], axis=1).ravel().tolist(),
                            "items": sorted(names),
                            "longest": int((b - a).max(initial=0)),
                        }
                    )
                    row += 1
            yield pa.array(
                out,
                pa.struct(
                    [("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())),
                     ("longest", pa.int32())]
                ),
            )

    return find


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list[str], list[str]]]:
    """The benchmark's items in blocks of bounded size, streamed through the driver."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if text is None:
            continue
        ids.append("" if item is None else item)
        texts.append(text)
        size += len(text)
        if size >= BENCHMARK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, out: str = "benchmark_matches",
) -> DataFrame:
    """``docs`` with a struct column telling which benchmark passages each text repeats.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A
    match is any ``window`` consecutive words of an item, or all words of a shorter
    item.  The struct holds ``n_words``, ``hits`` (start and end word numbers of the
    maximal matched runs, flattened), the sorted ``items`` and the ``longest`` run.

    Null and empty texts have no words and no matches; items without words match
    nothing; items with equal ids count as one.  All columns of ``docs`` are kept.
    """
    bound_batches(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    found: Column = F.lit(None).cast(FOUND)
    for ids, texts in _passes(benchmark, item_col, item_text_col):
        find = arrow_udf(_finder(sc.broadcast(Passages(ids, texts, window))), FOUND)
        found = find(F.col(text_col), found)
    return docs.withColumn(out, found)


def hit_words(matches: Column) -> Column:
    """How many words of the text lie inside a matched run."""
    return F.aggregate(
        matches["hits"], F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-1).cast("bigint").alias("sign")),
        lambda acc, x: F.struct((acc["sum"] + acc["sign"] * x).alias("sum"), (-acc["sign"]).alias("sign")),
        lambda acc: acc["sum"],
    )


def is_contaminated(matches: Column, least_pct: int = 5) -> Column:
    """Whether matched runs cover at least ``least_pct`` percent of the words."""
    return (hit_words(matches) > 0) & (100 * hit_words(matches) >= least_pct * matches["n_words"])
