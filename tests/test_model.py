"""Training rows, vocabulary, folds, splits and the classifier."""

import re
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from billfold.config import CATEGORIES
from billfold.operators import model as MD
from billfold.operators.supplied import ArrayNaiveBayes, tokens
from billfold.plans import model as PM


def test_label_order_and_dropped_rows(spark):
    # Made-up training rows, including bad labels.
    rows = [("a", "Food"), ("b", "Travel"), ("c", "food"), ("d", None), ("e", "Groceries"), ("f", "")]
    df = spark.createDataFrame(rows, "description STRING, category STRING")
    good, dropped = MD.labelled_rows(df, "description", "category")
    assert {(r.description, r.label) for r in good.collect()} == {("a", 0), ("b", 8)}
    assert dropped.count() == 4


def test_vocabulary_matches_counter(spark, sf01):
    texts = [r.description for r in spark.read.parquet(f"{sf01}/labelled_descriptions.parquet").collect()]
    counts = Counter(t for text in texts if text is not None for t in tokens(text))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    want = {tok: (i + 2, n) for i, (tok, n) in enumerate(ranked)}
    got = {r.token: (r.token_id, r["count"]) for r in PM.fit_vocabulary(spark, sf01).collect()}
    assert got == want


def test_encode_texts(spark, sf01):
    vocab = {r.token: r.token_id for r in PM.fit_vocabulary(spark, sf01).collect()}
    ledger = {r.id: r.description for r in spark.read.parquet(f"{sf01}/ledger.parquet").collect()}
    got = {r.id: r.token_ids for r in PM.encode_texts(spark, sf01).collect()}
    assert set(got) == set(ledger)
    for i, text in ledger.items():
        assert got[i] == [vocab.get(t, 1) for t in tokens(text)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_folds_and_split(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    folds = PM.stratified_folds(spark, folder)
    sizes = folds.groupBy("label", "fold").count().groupBy("label").agg(F.min("count"), F.max("count"), F.count("*"))
    for r in sizes.collect():
        assert r[2] - r[1] <= 1 and r[3] == 5
    again = PM.stratified_folds(spark, folder)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))
    split = PM.split_dataset(spark, folder)
    n = split.count()
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    for name, share in [("train", 0.6), ("validation", 0.2), ("test", 0.2)]:
        assert abs(counts[name] - share * n) <= 0.02 * n + 10
    approx = PM.approx_stratified_folds(spark, folder).groupBy("label").pivot("fold", list(range(5))).count().na.fill(0)
    for label, *held in approx.collect():  # repeated rows are spread as different ones are
        assert all(abs(h - sum(held) / 5) <= 2 * sum(held) ** 0.5 + 5 for h in held), label


def test_approx_folds_balance_distinct_rows(spark):
    # Made-up distinct rows: with no repeated content the per-row hash balances each label.
    rows = spark.range(20000).select(
        F.concat(F.lit("MERCHANT "), F.col("id").cast("string")).alias("description"),
        (F.col("id") % 9).cast("int").alias("label"),
    )
    approx = MD.approx_stratified_folds(rows)
    per = {r.label: r["count"] for r in approx.groupBy("label").count().collect()}
    for r in approx.groupBy("label", "fold").count().collect():
        n = per[r.label]
        assert 0.8 * n / 5 - 10 <= r["count"] <= 1.2 * n / 5 + 10


def test_classifier_beats_majority_and_round_trips(spark, sf01, scratch):
    rows = PM._labelled(spark, sf01)
    train, test = PM._held_out(spark, sf01)
    scored = PM.train_classifier(spark, sf01).collect()
    acc = sum(r.label == r.predicted for r in scored) / len(scored)
    top = train.groupBy("label").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert acc > top
    model = MD.fit_text_model(rows)
    version = PM.publish_model(model, f"{scratch}/models")
    assert PM.latest_model_version(f"{scratch}/models") == version
    loaded = PipelineModel.load(f"{scratch}/models/{version}")
    # Made-up descriptions, including empty and punctuation-only text.
    probe = spark.createDataFrame([("NEW PLACE DELI",), ("",), ("!!!",), (None,), ("Sender: X PAYROLL",)], "description STRING")
    a = [(r.predicted, r.probability) for r in MD.scored(model, probe).collect()]
    b = [(r.predicted, r.probability) for r in MD.scored(loaded, probe).collect()]
    assert a == b and all(0 <= p < len(CATEGORIES) for p, _ in a)
    exported = ArrayNaiveBayes.from_pipeline(model)
    texts = [r.description for r in rows.collect()]
    import pandas as pd
    names = list(exported(pd.Series(texts)))
    spark_names = [CATEGORIES[r.predicted] for r in MD.scored(model, rows).collect()]
    assert names == spark_names


def test_cross_validation_beats_majority(spark, sf01):
    folds = {r.fold: r for r in PM.cross_validate_classifier(spark, sf01).collect()}
    assert set(folds) == {0, 1, 2, 3, 4, None}
    assert folds[None].rows == sum(folds[f].rows for f in range(5))
    assert abs(folds[None].accuracy - sum(folds[f].accuracy for f in range(5)) / 5) < 1e-12
    assert all(folds[f].accuracy > 0.3 for f in range(5))


def test_neural_option_beats_majority(spark, data_root):
    folder = f"{data_root}/sf0.1"
    train, _ = PM._held_out(spark, folder)
    scored = PM.train_classifier(spark, folder, kind="neural").collect()
    acc = sum(r.label == r.predicted for r in scored) / len(scored)
    top = train.groupBy("label").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert acc > top
    by_text = {}
    for r in scored:
        by_text.setdefault(r.description, set()).add(r.predicted)
    assert all(len(v) == 1 for v in by_text.values())


def test_labels_keep_their_number_when_classes_are_missing(spark):
    rows = spark.createDataFrame([("noodle", 0), ("ferry", 8), ("ferry boat", 8), ("lecture", 4)], "description string, label int")
    got = MD.scored(MD.fit_text_model(rows), rows).collect()
    assert all(r.predicted == r.label and len(r.probs) == MD.N_CLASSES for r in got)
