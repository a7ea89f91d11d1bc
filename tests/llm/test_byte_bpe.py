"""Byte-level BPE against the reference library, and back again."""

import os
import random

import numpy as np
import pytest
import tiktoken

pytest.importorskip("billfold.llm")

from billfold.llm.byte_bpe import SPLIT_PATTERN, BytePairs, RankQueue, decoded_bytes, read_ranks, with_token_ids


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    ranks = {token: i for i, token in read_ranks(ranks_path).tokens.items()}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_queue_gives_the_least_rank_with_all_its_positions():
    queue, rng = RankQueue(300_000), random.Random(3)
    waiting = [(rng.choice([0, 63, 64, 4095, 4096, 262_144, 299_999, rng.randrange(300_000)]), i) for i in range(500)]
    want = {}
    for rank, position in waiting:
        want.setdefault(rank, []).append(position)
    queue.push(*np.array(waiting).T)
    for rank in sorted(want):
        least, positions = queue.pop()
        assert (least, positions.tolist()) == (rank, want[rank])
    assert not queue


def odd_texts():
    rng = random.Random(5)
    alphabet = "ab eE'st12 \n\t 　éß中文हि\U0001f600‍.,-_<|>"
    mixed = ["".join(rng.choices(alphabet, k=rng.randrange(1, 200))) for _ in range(300)]
    long_runs = ["a" * 5000, " " * 3001 + "x", "ab" * 4000, "中文" * 2000, "".join(rng.choices("abcdeaeiou", k=20_000))]
    return [*mixed, *long_runs, "", "it's they'll <|endoftext|>", "é ﻿\x00\x1f \x85"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks_path, library):
    texts = [*odd_texts(), None, "twice", "twice"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, note string")
    encoded = with_token_ids(df, ranks_path)
    assert encoded.columns == ["doc_id", "text", "note", "token_ids"]
    rows = encoded.withColumn("decoded", decoded_bytes(encoded, ranks_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text), repr(text[:50])
        assert bytes(row.decoded) == text.encode()
    assert with_token_ids(df.limit(0), ranks_path).count() == 0


def test_long_texts_are_cut_where_no_pre_token_is(monkeypatch, ranks_path, library):
    monkeypatch.setattr("billfold.llm.byte_bpe.STRETCH", 7)
    pairs = read_ranks(ranks_path)
    for text, ids in zip(odd_texts(), pairs.encode(odd_texts()), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)


def test_a_lower_rank_may_appear_while_merging():
    # "abc" ranks before "bc", and may also be reached through "ab": the least rank always goes first.
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256, b"ab": 257, b"bc": 258, b"cab": 259, b"abcab": 260}
    library = tiktoken.Encoding("small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    texts = ["".join(rng.choices("abc", k=rng.randrange(2, 60))) for _ in range(3000)]
    for text, ids in zip(texts, BytePairs(ranks).encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)


def test_unknown_ids_decode_to_null(spark, ranks_path):
    df = spark.createDataFrame([(1, [5, 99_999_999]), (2, None), (3, [])], "n int, token_ids array<int>")
    got = {r.n: r.d for r in df.select("n", decoded_bytes(df, ranks_path).alias("d")).collect()}
    assert got == {1: None, 2: None, 3: bytearray(b"")}
