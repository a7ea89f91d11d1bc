"""Byte-level BPE: texts to token ids by a table of merge ranks, and ids back to bytes.

A text is split into pre-tokens, and each is merged on its own: the pair of neighbours
whose joined bytes have the least rank merges first, the leftmost of equal ones.  The
pre-tokens that a worker does not know yet are merged together, as one linked list of
tokens.  Its pairs wait in a queue with one bucket per rank; a bitmap in levels says which
buckets hold anything, so the next rank is found by a few find-first-set steps however
many pairs wait.  A bucket is merged as a whole, so a pre-token of millions of bytes (a
text without spaces, a run of blanks) costs no more per byte than short words do.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from billfold.llm.arrays import bound_batches

# How texts are split before merging; belongs to the rank files this module reads.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRE_TOKENS = regex.compile(SPLIT_PATTERN)
# White space behind anything else always starts a new pre-token, so a text can be cut there.
_SAFE_CUT = regex.compile(r"(?<=\S)\s")
# Characters split at a time, which bounds what a worker holds of a long text.
STRETCH = 1 << 22

# Bytes of pre-tokens whose ids a worker remembers before it drops those that do not recur.
REMEMBERED = 3_000_000

WORD_BITS = 64
# Stands for the rank of a pair that does not merge.
NEVER = np.iinfo(np.int64).max


class RankQueue:
    """Positions waiting by rank; ``pop`` gives the least rank with all its positions."""

    def __init__(self, ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        # The lowest level has a bit per rank, every other one a bit per word below it.
        self._levels = [[0] * -(-ranks // WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // WORD_BITS))

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
        ends = [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends, strict=True):
            bucket = self._buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[start:end])
                continue
            self._buckets[rank] = [positions[start:end]]
            for level in self._levels:
                rank, bit = divmod(rank, WORD_BITS)
                before = level[rank]
                level[rank] = before | 1 << bit
                if before:
                    break

    def pop(self) -> tuple[int, np.ndarray]:
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * WORD_BITS + (word & -word).bit_length() - 1
        emptied = rank
        for level in self._levels:
            emptied, bit = divmod(emptied, WORD_BITS)
            level[emptied] ^= 1 << bit
            if level[emptied]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairs:
    """Merge ranks, and the ids (as 32-bit integers in a row) of the pre-tokens seen lately."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._bytes = np.array([ranks[bytes([i])] for i in range(256)])
        self._token_at = np.full(max(self.tokens) + 1, None)
        self._token_at[list(self.tokens)] = list(self.tokens.values())
        # Every way to put a token together from two others.
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._pairs = np.array([*sorted(pairs), NEVER])
        self._merged = np.array([*(pairs[pair] for pair in sorted(pairs)), NEVER])
        self._known: dict[str, bytes] = {}
        self._held = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = self._pairs.searchsorted(pair)
        return np.where(self._pairs[at] == pair, self._merged[at], NEVER)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids left of each word when no pair of its neighbours has a rank.

        A waiting pair counts only if it still has the rank it was queued with; others are
        stale and skipped.
        """
        size = sum(map(len, words))
        token = np.append(self._bytes[np.frombuffer(b"".join(words), np.uint8)], 0)
        # A last entry that belongs to no word stands behind the end of the list.
        word = np.append(np.repeat(np.arange(len(words)), [len(w) for w in words]), -1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[size] = size
        there = np.ones(size + 1, bool)
        there[size] = False
        pair = np.full(size + 1, NEVER)
        pair[:-1] = np.where(word[:-1] == word[1:], self._rank(token[:-1], token[1:]), NEVER)
        waiting = np.flatnonzero(pair != NEVER)
        self._queue.push(pair[waiting], waiting)
        while self._queue:
            rank, at = self._queue.pop()
            at = at[pair[at] == rank]
            if len(at) > 1:
                at = self._in_turn(np.unique(at), rank, token, word, after, before)
            if not len(at):
                continue
            second = after[at]
            end = after[second]
            there[second] = False
            pair[second] = NEVER
            token[at], after[at], before[end] = rank, end, at
            left = before[at]
            changed = np.concatenate([at, left[(left >= 0) & (word[left] == word[at])]])
            right = after[changed]
            new = np.where(word[right] == word[changed], self._rank(token[changed], token[right]), NEVER)
            pair[changed] = new
            some = new != NEVER
            self._queue.push(new[some], changed[some])
        ids = token[there].astype("<i4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word[there], minlength=len(words)))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _in_turn(
        self, at: np.ndarray, rank: int, token: np.ndarray, word: np.ndarray, after: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Those of the pairs of one rank that may merge at once, as if one by one from the left.

        Of pairs that share a token every other one merges.  If a merge makes a pair of a
        lower rank, what follows in its word waits until that pair has merged.
        """
        number = np.arange(len(at))
        joined = np.append(False, after[at[:-1]] == at[1:])
        at = at[(number - np.maximum.accumulate(np.where(joined, 0, number))) % 2 == 0]
        same = np.append(False, word[at[1:]] == word[at[:-1]])
        if not same.any():
            return at
        second, left = after[at], before[at]
        end = after[second]
        beside = np.append(False, second[:-1] == left[1:])
        lower = (word[end] == word[at]) & (self._rank(np.full(len(at), rank), token[end]) < rank)
        to_left = np.where(beside, rank, token[left])
        lower |= (left >= 0) & (word[left] == word[at]) & (self._rank(to_left, np.full(len(at), rank)) < rank)
        if not lower.any():
            return at
        earlier = np.cumsum(lower) - lower
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
        wait = earlier > earlier[first]
        self._queue.push(np.full(int(wait.sum()), rank), at[wait])
        return at[~wait]

    def _learn(self, pre_tokens: set[str]) -> None:
        new = []
        for pre_token in pre_tokens:
            data = pre_token.encode()
            self._held += len(data)
            whole = self._ranks.get(data)
            if whole is None:
                new.append((pre_token, data))
            else:
                self._known[pre_token] = whole.to_bytes(4, "little")
        if new:
            names, words = zip(*new, strict=True)
            self._known.update(zip(names, self.merged(words), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        parts: list[list[bytes]] = [[] for _ in texts]
        found: list[tuple[int, list[str]]] = []
        size = 0

        def look_up() -> None:
            present = set().union(*(pre_tokens for _, pre_tokens in found))
            if self._held > REMEMBERED:
                self._known = {word: self._known[word] for word in present & self._known.keys()}
                self._held = sum(map(len, self._known))
            self._learn(present.difference(self._known))
            for row, pre_tokens in found:
                parts[row].append(b"".join(map(self._known.__getitem__, pre_tokens)))
            found.clear()

        for row, text in enumerate(texts):
            start = 0
            while start < len(text):
                cut = _SAFE_CUT.search(text, start + STRETCH)
                end = cut.start() if cut else len(text)
                found.append((row, _PRE_TOKENS.findall(text, start, end)))
                size, start = size + end - start, end
                if size >= STRETCH:
                    look_up()
                    size = 0
        look_up()
        return [np.frombuffer(b"".join(part), "<i4") for part in parts]

    def decode(self, ids: np.ndarray) -> bytes | None:
        """The bytes the ids stand for; None if one of them is no token."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._token_at):
            return None
        tokens = self._token_at[ids].tolist()
        return None if None in tokens else b"".join(tokens)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> BytePairs:
    """The merge ranks of a file with lines of a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _encoder(path: str) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = read_ranks(path)
        for texts in parts:
            ids = pairs.encode([text or "" for text in texts.to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)])
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    return encode


def _decoder(path: str) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = read_ranks(path)
        for lists in parts:
            rows = (None if ids.values is None else ids.values.fill_null(-1).to_numpy() for ids in lists)
            yield pa.array([None if ids is None else pairs.decode(ids) for ids in rows], pa.binary())

    return decode


def with_token_ids(
    docs: DataFrame, ranks_path: str, *, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """``docs`` with the token ids of every whole text, as an array of integers.

    ``ranks_path`` must be readable on every executor.  No special tokens are added or
    recognised.  A null or empty text has no ids; a column already named ``ids_col`` is
    replaced, all others stay.
    """
    bound_batches(docs.sparkSession)
    return docs.withColumn(ids_col, arrow_udf(_encoder(os.fspath(ranks_path)), "array<int>")(F.col(text_col)))


def decoded_bytes(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> Column:
    """The bytes that the token ids of each row stand for.

    They need not be valid UTF-8, as a token may end within a character.  Null ids, and
    ids that no token has, give null.
    """
    bound_batches(docs.sparkSession)
    return arrow_udf(_decoder(os.fspath(ranks_path)), "binary")(F.col(ids_col))
