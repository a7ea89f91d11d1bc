"""Removing byte strings that occur elsewhere, by sorting suffixes in range partitions.

A suffix is ordered by its leading tokens: fingerprints of its first and second half
of a window.  Sampled splitters deal suffixes into ranges of the leading token, each
range is sorted by one token after the other, and neighbours are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billfold.llm.arrays import text_blocks
from billfold.llm.repeats import Windows, row_spans, with_repeats

CUT = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>"


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for _, offsets, data in text_blocks(texts):
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            low, high = row_spans(starts, ends, len(out), b - a)
            edges = np.concatenate([[0], np.stack([low, high], axis=1).ravel(), [b - a]]) + a
            kept = b"".join([data[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2], strict=True)])
            out.append((b - a, int((high - low).sum()), len(low), kept))
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    columns = list(zip(*out, strict=True)) or [()] * 4
    types = [pa.int64()] * 3 + [pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def remove_repeated_bytes(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 400
) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every document.

    Every byte that lies in a ``width``-byte string which also starts anywhere else, in
    the same document or another, is removed; ``kept`` is the rest, which may end inside
    a character.  Strings are judged on the input and never cross documents.

    A null text is empty.  Ids should be unique: rows that share one (or have none) are
    cut where any of them repeats.  Other columns are ignored.
    """
    kind = Windows(width=width, gram=min(16, width // 2), by_word=False, keep_first=False, piece=max(1, width // 25))
    found = with_repeats(docs, kind, id_col, text_col, lambda windows: windows.repartitionByRange("lead"))
    cut = arrow_udf(_cut, CUT)("text", "starts", "ends")
    return found.select(F.col("id").alias(id_col), cut.alias("cut")).select(id_col, "cut.*")

