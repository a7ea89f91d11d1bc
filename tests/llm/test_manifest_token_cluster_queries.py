"""The whole jobs on the tables of a folder against plain versions."""

import hashlib
import math
import os
import zlib

import pyarrow.parquet as pq
import pytest
import tiktoken

pytest.importorskip("billfold.llm")

from billfold.llm import queries
from billfold.llm.byte_bpe import SPLIT_PATTERN, read_ranks


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_byte_tokens(spark, folder):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).tokens
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in ranks.items()}, special_tokens={})
    want = []
    for doc in rows(folder, "documents"):
        text = doc["text"] or ""
        ids = library.encode_ordinary(text)
        want.append((doc["doc_id"], len(ids), sha(" ".join(map(str, ids))), sha(text)))
    assert sorted(tuple(r) for r in queries.byte_tokens(spark, folder).collect()) == sorted(want)


def test_document_manifest(spark, folder):
    def leaf(doc, more=0):
        chars = None if doc["n_chars"] is None else doc["n_chars"] + more
        values = (doc["doc_id"], doc["source"], doc["lang"], chars, doc["text"])
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def climb(nodes, at):
        """The root over the nodes, and node ``at``'s siblings with their side."""
        beside = []
        while len(nodes) > 1:
            pair = nodes[at & ~1 : (at & ~1) + 2]
            beside.append((pair[1 - at % 2], at % 2) if len(pair) == 2 else (None, 0))
            nodes, at = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], at // 2
        return nodes[0], beside

    by_lang = {}
    for doc in sorted(rows(folder, "documents"), key=lambda d: d["doc_id"]):
        by_lang.setdefault(doc["lang"], []).append(doc)
    order = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    subroots = [climb([leaf(d) for d in by_lang[x]], 0)[0] for x in order]
    want = {}
    for number, lang in enumerate(order):
        nodes = [leaf(d) for d in by_lang[lang]]
        root, last = climb(subroots, number)
        for at, doc in enumerate(by_lang[lang]):
            steps = climb(nodes, at)[1] + last
            node = leaf(doc, zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 0)
            for other, first in steps:
                node = sha((other or "") + node if first else node + (other or ""))
            proof = sha("".join(other or "" for other, _ in steps))
            want[doc["doc_id"]] = (nodes[at], subroots[number], root, proof, node, node == root)
    got = queries.document_manifest(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert 0 < sum(not r.verified for r in got) < len(got) / 3


def test_embedding_clusters(spark, folder):
    kept = {
        r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in rows(folder, "embeddings")
        if r["embedding"] is not None and len(r["embedding"]) == 64
        and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    centroids = [kept[i] for i in sorted(kept, key=lambda i: sha(f"1:{i}"))[:16]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(3):
        members = {}
        for v in kept.values():
            members.setdefault(place(v)[1], []).append(v)
        for j, own in members.items():
            centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    placed = {i: place(v) for i, v in kept.items()}
    inertia = {}
    for distance, j in placed.values():
        inertia[j] = inertia.get(j, 0) + distance
    want = {
        (i, j, distance, inertia[j], sum(inertia.values()), sha(",".join(map(str, centroids[j]))))
        for i, (distance, j) in placed.items()
    }
    got = queries.embedding_clusters(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
