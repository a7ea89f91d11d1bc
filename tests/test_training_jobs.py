"""Conflicting labels, training files, folds of repeated rows and topic records."""

import json

from pyspark.sql import functions as F

from billfold.config import CATEGORIES
from billfold.operators import model as MD
from billfold.plans import mail
from billfold.plans import model as P


def test_texts_with_several_labels(spark, scratch):
    # Made-up training rows.
    rows = [("Big  Store!", "Food"), ("big store", "Travel"), ("BIG STORE", "Travel"), ("Cafe", "Food"), ("cafe.", "Food"),
            ("...", "Travel"), ("", "Food"), (None, "Travel"), ("big store", "Groceries")]
    spark.createDataFrame(rows, "description STRING, category STRING").write.parquet(
        f"{scratch}/labelled_descriptions.parquet")
    got = {r.text: tuple(r)[1:] for r in P.conflicting_labels(spark, scratch).collect()}
    assert got == {"big store": (3, [0, 8], 8, 2 / 3), "": (2, [0, 8], 0, 0.5)}


def test_training_files_keep_descriptions_as_they_are(spark, scratch):
    texts = [' outer "quotes", commas ', "back\\slash\\", "line\nbreak", "line\r\nbreak", "NA", "Größe", '"', '\\"', ""]
    options = {"header": True, "escape": '"', "quoteAll": True, "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    named = spark.createDataFrame([(t, CATEGORIES[i]) for i, t in enumerate(texts)] + [("x", "none of them")],
                                  "description STRING, category STRING")
    named.write.csv(f"{scratch}/text", **options)
    spark.createDataFrame([(t, i) for i, t in enumerate(texts)] + [("x", 9), ("x", None)],
                          "description STRING, category_num INT").write.csv(f"{scratch}/numeric", **options)
    got = P.import_training_files(spark, f"{scratch}/text", f"{scratch}/numeric", f"{scratch}/out")
    want = [(t or None, i) for i, t in enumerate(texts)]
    for source in ("text", "numeric"):
        found = got.where(F.col("source") == source).select("description", "label").collect()
        assert sorted(map(tuple, found), key=lambda r: r[1]) == want
    dropped = spark.read.parquet(f"{scratch}/out/dropped_labels").collect()
    assert {r.source: r.rows_dropped for r in dropped} == {"text": 1, "numeric": 2}


def test_repeated_rows_are_dealt_over_all_folds(spark):
    rows = spark.createDataFrame([("same", 0)] * 500 + [(f"t{i}", 0) for i in range(500)], "description STRING, label INT")
    got = MD.approx_stratified_folds(rows, 5).groupBy("fold").count().collect()
    assert len(got) == 5 and all(abs(r["count"] - 200) <= 2 * 1000**0.5 + 5 for r in got)


def test_topic_records_carry_a_null_category(spark, sf01):
    want = {r.message_id: r for r in mail.extract_transactions(spark, sf01).collect()}
    rows = mail.mail_topic_records(spark, sf01).collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        record = json.loads(r.value)
        assert len(record) == 9 and record["category"] is None and record["updated_at"] == "2024-02-01 00:00:00"
        assert record["amount"] == want[r.message_id].amount and record["description"] == want[r.message_id].description


def test_embedding_classifier_beats_the_most_frequent_label(spark, sf01):
    got = P.train_embedding_classifier(spark, sf01).first()
    assert got.test_rows >= 50 and got.accuracy > 0.3 and got.cross_entropy < 2.197
