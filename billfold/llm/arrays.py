"""Numpy helpers over Arrow text columns: words, rolling hashes and sliding minima.

Everything here works on the raw UTF-8 bytes of a block of rows at once, so the
Python cost is per block and not per word.  A block holds about ``BLOCK_BYTES``
of text (or one longer row), which bounds a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 19
U64 = np.uint64
LAST = U64(2**64 - 1)

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

_byte = np.arange(256)
_lowered = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
SPACES = (_byte == 32) | ((_byte >= 9) & (_byte <= 13))
NOT_SPACE = ~SPACES
# Bytes of words made of digits, letters and anything outside ASCII.
WORD_BYTES = ((_byte >= 48) & (_byte <= 57)) | ((_lowered >= 97) & (_lowered <= 122)) | (_byte >= 128)
# One random odd value per byte; the second table gives both cases of A-Z the same value.
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
LOWERED_VALUES = BYTE_VALUES[_lowered]


def bound_batches(spark: SparkSession) -> None:
    """Hand Python workers a few megabytes of rows at a time, whatever the session's batch size."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES, most_rows: int = 2000
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of consecutive runs of rows; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), first + most_rows, n)
        yield first, offsets[first : end + 1] - offsets[first], data[offsets[first] : offsets[end]]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole value."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def _powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    have = _POWERS.get(which)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 1024)
        base = _MULTIPLIERS[which]
        steps = [np.full(size, U64(b)) for b in (base, pow(base, -1, 2**64))]
        for s in steps:
            s[0] = 1
        have = _POWERS[which] = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
    return have


class Rolling:
    """Hashes of any slice of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray, which: int = 0):
        powers, self._inverse = _powers(len(values) + 1, which)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` values."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:-width]) * self._inverse[:n])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block, and each row's range of word numbers.

    ``inside`` says which byte values belong to words.  Words never cross rows.
    """
    mask = np.zeros(len(data) + 2, bool)
    mask[1:-1] = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    change = mask[1:] != mask[:-1]
    start = np.flatnonzero((change | cut) & mask[1:])
    end = np.flatnonzero((change | cut) & mask[:-1])
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    return Rolling(values[data]).slices(start, end)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width`` values, in linear time."""
    n = len(values)
    if n < width:
        return np.zeros(0, values.dtype)
    padded = np.full(-(-n // width) * width, LAST)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    head = np.minimum.accumulate(blocks, axis=1).ravel()
    tail = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(tail[: n - width + 1], head[width - 1 : n])


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(x).view(np.int64)


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``lengths`` consecutive values each."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def union_length(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or touching [start, end) runs into maximal ones."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    fresh = np.concatenate([[True], start[1:] > reach[:-1]])
    return start[fresh], reach[np.concatenate([np.flatnonzero(fresh)[1:] - 1, [len(start) - 1]])]
