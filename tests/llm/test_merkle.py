"""Merkle trees over small made-up records against a plain recursive version."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("billfold.llm")

from billfold.llm.merkle import completion_log, dataset_manifest, folded, height_of, log_position, prove_leaves, record_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels from the leaves to the root."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def proof(tree, at):
    found = []
    for level in tree[:-1]:
        beside = at ^ 1
        found.append(level[beside] if beside < len(level) else None)
        at //= 2
    return found


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 13, 31, 64, 100])
def test_positions_address_every_node_of_a_log(leaves):
    tree = levels([digest(str(i)) for i in range(leaves)])
    log = completion_log(tree[0], height_of(leaves))
    assert len(log) == sum(map(len, tree))
    for level, nodes in enumerate(tree):
        assert [log[p] for p in log_position(np.arange(len(nodes)), level, leaves)] == nodes


@pytest.mark.parametrize("run_height", [1, 2, 3])
def test_proofs_over_several_tiers(spark, run_height):
    sizes = {"a": 1, "b": 2, "c": 4, "d": 5, "e": 8, "f": 9, "g": 37, None: 7}
    rows = [(t, i, (digest(f"{t}{i}"),)) for t, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "tree string, position bigint, member struct<digest:string>")
    got = {(r.tree, r.position): r for r in prove_leaves(df, run_height).collect()}
    assert len(got) == len(rows)
    for name, n in sizes.items():
        tree = levels([digest(f"{name}{i}") for i in range(n)])
        for i in range(n):
            row = got[name, i]
            assert row.member.digest == tree[0][i] and row.root == tree[-1][0]
            assert [s.sibling for s in row.steps] == proof(tree, i)


def test_manifest_folds_to_the_root_and_shows_tampering(spark):
    rows = [(i, ["de", "en", None, "é"][i % 4] if i > 3 else "lone" if i == 3 else "en", f"text {i}") for i in range(60)]
    rows += [(70, "en", None), (70, "en", None), (71, "en", ""), (None, "en", "no id")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    made = dataset_manifest(df, record_digest("doc_id", "leaf"), group_col="lang", order_col="doc_id", carry=["doc_id", "lang"])
    got = made.withColumn("same", folded(F.col("leaf"), F.col("steps"))).withColumn(
        "changed", folded(F.sha2(F.col("leaf"), 256), F.col("steps"))
    ).collect()
    assert len(got) == len(rows)

    def leaf(doc_id, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((-1 if doc_id is None else doc_id, leaf(doc_id, text)))
    trees = {g: levels([x for _, x in sorted(own)]) for g, own in groups.items()}
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    top = levels([trees[g][-1][0] for g in order])
    for row in got:
        tree = trees[row.lang]
        want = proof(tree, tree[0].index(row.leaf)) + proof(top, order.index(row.lang))
        assert row.subroot == tree[-1][0] and row.root == top[-1][0] == row.same != row.changed
        if row.doc_id != 70:
            assert [s.sibling for s in row.steps] == want
    assert dataset_manifest(df.limit(0), record_digest("leaf"), group_col="lang", order_col="doc_id").count() == 0
