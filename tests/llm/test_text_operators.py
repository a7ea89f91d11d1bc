"""Text operators against plain versions on small made-up rows, odd ones included."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("billfold.llm")

from billfold.llm.decontaminate import hit_words, is_contaminated, with_benchmark_matches
from billfold.llm.minhash import near_duplicates
from billfold.llm.packing import pack_documents
from billfold.llm.pii import labelled_examples, masked, pattern_spans, personal_data, train_tagger
from billfold.llm.quality import fit_quality_model, quality_score
from billfold.llm.substring_dedup import remove_repeated_passages
from billfold.llm.suffix_dedup import remove_repeated_bytes
from billfold.llm.tagger import Tagger

SCHEMA = "doc_id long, text string, id string, size int"  # two columns clash with names used inside


def made_up_texts(count=60, seed=4):
    """Made-up documents: random words, shared passages, near copies, periodic and odd texts."""
    rng = np.random.default_rng(seed)
    vocabulary = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 7))) for _ in range(400)]
    write = lambda n: " ".join(rng.choice(vocabulary, n))
    shared = write(120)
    texts = [None, "", "   ", "one", "one", "ab " * 700, "x" * 1500, "Shared\tWORDS\n" + shared]
    for i in range(count):
        text = write(int(rng.integers(5, 400)))
        texts.append(text if i % 3 else text + " " + shared[i : i + 500] + " " + write(9))
        if i % 4 == 0:
            texts.append(text.replace(" ", "  ", 1) + " " + write(1))
    return dict(enumerate(texts + texts[20:24]))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(5)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_bytes_that_repeat_anywhere_are_removed(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = {}
    for t in raw.values():
        for k in range(len(t) - 99):
            seen[t[k : k + 100]] = seen.get(t[k : k + 100], 0) + 1
    want = {}
    for i, t in raw.items():
        covered = np.zeros(len(t), bool)
        for k in range(len(t) - 99):
            if seen[t[k : k + 100]] > 1:
                covered[k : k + 100] = True
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        want[i] = (len(t), int(covered.sum()), runs, np.frombuffer(t, np.uint8)[~covered].tobytes())
    got = {i: (*v[:3], bytes(v[3])) for i, v in by_id(remove_repeated_bytes(docs, width=100)).items()}
    assert got == want


def test_passages_that_occur_earlier_are_removed(docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        covered = [False] * len(words)
        for k in range(len(words) - 11):
            if tuple(words[k : k + 12]) in seen:
                covered[k : k + 12] = [True] * 12
            seen.add(tuple(words[k : k + 12]))
        want[i] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered, strict=True) if not c))
    assert by_id(remove_repeated_passages(docs, width=12)) == want


def test_near_copies_link_exactly_when_their_shingles_do(docs, texts):
    sets, root = {}, {}
    for i, t in texts.items():
        words = re.findall(r"\S+", (t or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        root[i] = i
    for _ in texts:
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if root == before:
            break
    want = {i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert by_id(near_duplicates(docs)) == want
    assert sum(not kept for *_, kept in want.values()) > 10


def test_benchmark_windows_are_found_with_their_items(spark, docs, texts):
    passage = texts[7].split()
    items = [("a", " ".join(passage[10:40]).upper().replace("É", "é")), ("b", "one"), ("c", None), ("d", "!?"),
             ("e", "no such passage is in any of these texts at all, not even once or twice")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
    lower = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, t in texts.items():
        words, hit, names = lower(t), set(), set()
        for name, item in items:
            item = lower(item)
            size = min(13, len(item))
            for k in range(len(item) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[k : k + size]:
                        hit |= set(range(at, at + size))
                        names.add(name)
        want[i] = (len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words))
    found = with_benchmark_matches(docs, bench)
    assert found.columns == [*docs.columns, "benchmark_matches"]
    m = F.col("benchmark_matches")
    assert by_id(found.select("doc_id", m["n_words"], hit_words(m), m["items"], is_contaminated(m))) == want
    assert want[7][3] and want[3][3]


def test_packed_pieces_rebuild_the_token_ids(docs, texts):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and 4 * p.length == len(p.ids) for p in pieces)
    for i, t in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]


def test_patterns_match_like_plain_regular_expressions():
    text = ("Mail a.b@c-d.org,x@y @z.com q@@w.de a@b.c@d.e or 10.0.0.1 and 1.2.3.4.5.6.7.8 not 300.1.1.1; "
            "cards 4111 1111 1111 1111 and 4111111111111112; call +1 (555) 010-9999 or +12-3.")  # made-up values
    emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found = pattern_spans(text.encode())
    assert [(a, b) for a, k, b in found if k == 0] == emails
    assert [text[a:b] for a, k, b in found if k == 1] == ["10.0.0.1", "1.2.3.4", "5.6.7.8"]
    assert [text[a:b] for a, k, b in found if k == 2] == ["4111 1111 1111 1111"]
    assert [text[a:b] for a, k, b in found if k == 3] == ["+1 (555) 010-9999"]


def test_tagger_gradients_match_finite_differences():
    tagger = Tagger(5)
    tagger.p = {k: v.astype(np.float64) for k, v in tagger.p.items()}
    rng = np.random.default_rng(0)
    codes, gold = rng.integers(0, 256, (3, 6)), rng.integers(0, 5, (3, 6))
    _, grad = tagger.gradients(codes, gold)
    for name in tagger.p:
        at = (codes[0, 2], 3) if name == "embed" else tuple(int(rng.integers(0, n)) for n in tagger.p[name].shape)
        tagger.p[name][at] += 1e-4
        above = tagger.gradients(codes, gold)[0]
        tagger.p[name][at] -= 2e-4
        below = tagger.gradients(codes, gold)[0]
        tagger.p[name][at] += 1e-4
        assert grad[name][at] == pytest.approx((above - below) / 2e-4, abs=1e-3)


def test_tagger_finds_held_out_spellings_and_masks_them(spark):
    rows = [(1, "Bitte schreib an jana.46@mail.example.org oder ruf (212) 555-0147 an."), (2, None), (3, ""),
            (4, "Nichts Persönliches, nur 12 Äpfel.")]  # made-up values
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = train_tagger(docs)
    codes, gold = labelled_examples(["held out context "], 200, seed=99)
    path = tagger.best_path(tagger.emissions(codes), np.full(len(codes), codes.shape[1]))
    assert (path == gold)[gold > 0].mean() > 0.85
    spans = by_id(docs.select("doc_id", personal_data(tagger, docs)))
    assert ("email", 17, 41, True) in [tuple(s) for s in spans[1][0]]
    assert [spans[i][0] for i in (2, 3, 4)] == [[], [], []]
    text = by_id(docs.select("doc_id", masked(tagger, docs)))
    assert text[1][0].startswith("Bitte schreib an [EMAIL] oder ruf") and text[2][0] is None and text[4][0] == rows[3][1]


def test_quality_vote_separates_shouting_from_prose(spark):
    texts = made_up_texts(160, seed=8)
    rows = [(i, t if i % 3 or not t else t.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "quality")
    scored = docs.where("doc_id % 2 = 1 and doc_id > 8").withColumn(
        "score", quality_score(fit_quality_model(docs.drop("quality"), labels), docs)
    )
    right, count = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int")), F.count("*")).first()
    assert count > 50 and right > 0.9
    neutral = fit_quality_model(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality_score(neutral, docs)).collect()} == {0.5}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert remove_repeated_bytes(none).count() == remove_repeated_passages(none).count() == 0
    assert near_duplicates(none).count() == with_benchmark_matches(none, none.withColumnRenamed("id", "item_id")).count() == 0
    assert train_tagger(none).p
