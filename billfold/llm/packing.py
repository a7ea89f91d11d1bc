"""Cutting tokenized documents into power-of-two pieces, so that nothing needs padding.

A document of n tokens becomes as many full sequences as fit and then one piece per
binary digit of the rest.  Pieces of equal length form a bucket to draw batches from;
no sequence holds text of two documents.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from billfold.llm.arrays import bound_batches

END_OF_TEXT = 1
# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000


# How a tokenizer of this kind splits lower-cased text before it merges characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(0x130) if unicodedata.category(chr(c))[0] == kind)


# The same split for texts of plain Latin characters, which normalisation only lower-cases.
# Letters come first: no other alternative starts with one.
_WORDS = re.compile(
    rf"[{_class('L')}]+|'s|'t|'re|'ve|'m|'ll|'d|[{_class('N')}]|[^\s{_class('L')}{_class('N')}]+"
)
_NOT_PLAIN = re.compile("[^\n\t -~\u00a1-\u012f]|<\\|")


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """A worker's encoder, which keeps the words it knows from task to task."""
    return WordEncoder(path)


class WordEncoder:
    """Token ids of texts, exactly as the tokenizer gives them.

    A tokenizer that splits by ``SPLIT_PATTERN`` and marks word ends gives a word the
    same ids wherever it stands.  Such words are tokenized once and then looked up;
    texts with other than plain Latin characters, and other tokenizers, take the
    tokenizer's own path.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        setup = json.loads(self._tokenizer.to_str())
        self._by_word = SPLIT_PATTERN in json.dumps(setup["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\")
        self._by_word &= setup["model"].get("end_of_word_suffix") == "</w>" and '"Lowercase"' in json.dumps(setup)
        self._known: dict[str, bytes] = {}
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
            self._merger = Tokenizer(self._tokenizer.model)
            self._merger.pre_tokenizer = Sequence(
                [CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)]
            )

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), 200):
            part = words[i : i + 200]
            ids = np.array(self._merger.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            cuts = [0, *(4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()]
            joined = ids.tobytes()
            self._known.update(zip(part, (joined[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        plain = [_WORDS.findall(t.lower()) if self._by_word and not _NOT_PLAIN.search(t) else None for t in texts]
        self._learn(list(set().union(*filter(None, plain)).difference(self._known)))
        look_up = self._known.__getitem__
        return [
            np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            if words is None
            else b"".join(map(look_up, words))
            for text, words in zip(texts, plain, strict=True)
        ]


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences first, then the binary digits of what is left, largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << k for k in range(longest.bit_length() - 1, -1, -1) if rest >> k & 1
    ]


def _cut(path: str, longest: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows, starts, lengths, tokens, sizes = [], [], [], [], []
                for row, ids in enumerate(encoder.encode(texts)):
                    whole, at = ids + END_OF_TEXT.to_bytes(4, "little"), 0
                    for length in piece_lengths(len(whole) // 4, longest):
                        rows.append(row)
                        starts.append(at)
                        lengths.append(length)
                        sizes.append(len(whole) // 4)
                        tokens.append(whole[4 * at : 4 * (at + length)])
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sizes)),
                     pa.array(tokens, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "ids"],
                )

    return cut


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text", longest: int = 2048
) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset and ids.

    ``ids`` are little-endian unsigned 32-bit token ids.  A document's tokens end with id
    1; every token lies in exactly one piece.  Every piece is a sequence of its own, its
    length a power of two up to ``longest`` (itself one), so ``offset`` is 0 and no
    padding arises.  ``length`` is the bucket to batch by.

    A null or empty text has just the end token.  Rows that repeat an id, or have none,
    are packed like any other; other columns are ignored.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    bound_batches(docs.sparkSession)
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _cut(path=os.fspath(tokenizer_path), longest=longest),
        f"id {docs.schema[id_col].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary",
    )
    return pieces.select(
        F.col("id").alias(id_col), "start", "length", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids",
    )
