"""Vectors, shards and archives on small made-up rows, odd ones included."""

import base64
import gzip
import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("billfold.llm")

from billfold.llm import embedding_dedup
from billfold.llm.components import connected_components
from billfold.llm.embedding_dedup import near_duplicate_vectors
from billfold.llm.sharding import shard_by_size
from billfold.llm.warc import read_archives, write_archives


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("leaf", [1000, 40])
def test_vectors_link_like_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(embedding_dedup, "LEAF", leaf)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    near = np.repeat(base[:40], 4, axis=0) + rng.normal(size=(160, 16)) * 0.1
    vectors = np.concatenate([base, near, base[:5] * 3, base[:5]]).astype(float).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None),
             (904, [None, *vectors[0][1:]], 0), (905, [], 0), (906, [float("inf")] * 16, 1)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    least = np.arange(len(unit))
    for _ in least:
        least = np.array([least[row].min() for row in linked])
    want = {i: (int(linked[i].sum()) - 1, int(least[i]), bool(least[i] == i)) for i in range(len(unit))}
    want |= {i: (0, i, True) for i in range(900, 907)}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(df).collect()}
    assert set(got) == set(want)
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_shards_hold_every_row_once_in_equal_measure(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "é" * int(rng.integers(0, 300)) if i % 3 else "the same text", i) for i in range(3000)]
    rows += [(None, None, 1), (5, "twice", 2), (5, "twice", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shard_by_size(df, 4).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((a or -1, b or "") for a, b, _ in rows)
    sizes = {}
    for shard in range(4):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert all(r.size == len((r.text or "").encode()) + 1 for r in own)
        sizes[shard] = sum(r.size for r in own)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 601
    assert shard_by_size(df.limit(0), 4).count() == 0


@pytest.mark.parametrize("range_bytes", [16 << 20, 1000])
def test_archives_give_back_every_page(spark, range_bytes):
    noise = np.random.default_rng(3).integers(0, 256, 4000).astype(np.uint8).tobytes().decode("latin-1")
    html = ["<p>Größe</p>", "", None, "<p>Größe</p>", noise + "\x1f\x8b\x08WARC/1.1\r\n\r\n", "x" * 100_000, ""]
    pages = spark.createDataFrame([(i, f"http://e.example/{i}\n" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    found = write_archives(pages.repartition(2), "file://" + tempfile.mkdtemp(prefix="billfold-archives-"))
    got = {int(r.record_id[10:-1]): r for r in read_archives(found, range_bytes=range_bytes).collect()}
    first = {}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        source = first.setdefault(raw, i)
        assert got[i].payload_bytes == len(raw)
        assert got[i].record_type == ("response" if source == i else "revisit")
        assert bytes(got[i].payload) == (raw if source == i else b"")
        assert got[i].refers_to == (None if source == i else f"<urn:page:{source}>")
        assert got[i].digest == "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert len(got) == len(html)
    assert read_archives(found.where(F.lit(False))).count() == 0


def test_ranges_are_read_in_tasks_of_their_own_and_foreign_records_do_no_harm(spark):
    folder = tempfile.mkdtemp(prefix="billfold-archives-")
    # Made-up records of another writer: no length, a length that is no number, and no HTTP part.
    heads = [b"WARC/1.0\r\nWARC-Type: metadata", b"WARC/1.0\r\nContent-Length: many", b"WARC/1.1\r\nContent-Length: 4"]
    content = b"".join(gzip.compress(head + b"\r\n\r\nbody" + bytes(400)) for head in heads)
    with open(f"{folder}/foreign.warc.gz", "wb") as file:
        file.write(content)
    archives = spark.createDataFrame([(f"file://{folder}/foreign.warc.gz", len(content))], "path string, size long")
    found = read_archives(archives, range_bytes=40)
    assert found.rdd.getNumPartitions() == -(-len(content) // 40)
    assert sorted((r.record_type or "", r.offset == 0) for r in found.collect()) == [("", False), ("", False), ("metadata", True)]
