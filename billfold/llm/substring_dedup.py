"""Removing long word sequences that occur earlier, by compacting a graph of repeated k-mers.

Nodes are short word sequences and an edge is a window that leads from one to the next.
Repeated edges that follow each other without a branch are one path, which joins settle
as a whole; branching paths are settled edge by edge.  Every decision is carried back to
the coordinates (document and word number) that the edges came from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billfold.llm.arrays import NOT_SPACE, text_blocks, words
from billfold.llm.repeats import Windows, row_spans, with_repeats

CUT = "struct<n_words: bigint, n_removed: bigint, kept: string>"


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for _, offsets, data in text_blocks(texts):
        begin, end, rows = words(data, offsets, NOT_SPACE)
        # Every run of white space becomes one space; the last word of a row ends it.
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            low, high = row_spans(starts, ends, len(out), b - a)
            edges = (np.concatenate([[0], np.stack([low, high], axis=1).ravel(), [b - a]]) + a).tolist()
            parts = [
                b" ".join(data[begin[x] : end[y - 1]].tobytes().split())
                for x, y in zip(edges[::2], edges[1::2], strict=True)
                if y > x
            ]
            out.append((b - a, int((high - low).sum()), b" ".join(parts).decode()))
    columns = list(zip(*out, strict=True)) or [()] * 3
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_words", "n_removed", "kept"]
    )


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 20
) -> DataFrame:
    """(id, n_words, n_removed, kept) for every document.

    Every word that lies in a sequence of ``width`` words which also starts earlier (in a
    document with a smaller id, or further up in the same one) is removed; ``kept`` is the
    rest, joined by single spaces.  Words are runs of anything but ASCII white space.

    A null text has no words.  Ids should be unique: rows that share one (or have none)
    are not compared with each other and are cut alike.  Other columns are ignored.
    """
    kind = Windows(width=width, gram=max(1, min(5, width // 2)), by_word=True, keep_first=True)
    found = with_repeats(docs, kind, id_col, text_col, lambda windows: windows.repartition("lead"))
    cut = arrow_udf(_cut, CUT)("text", "starts", "ends")
    return found.select(F.col("id").alias(id_col), cut.alias("cut")).select(id_col, "cut.*")
