"""Repeatable runs: draining a topic by offsets, and the way from all sources to the ledger."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from billfold.config import LEDGER_COLUMNS, LEDGER_DDL
from billfold.operators import model as MD
from billfold.plans import model as PM

FEED = "seq bigint, topic string, kafka_partition int, kafka_offset bigint, produced_at timestamp, value string"


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*LEDGER_COLUMNS).collect()), key=str)


def record(id, source, **more):
    return json.dumps({"id": id, "pipeline_source": source, **more})


def put(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


@pytest.fixture
def topic(spark, scratch):
    """A made-up topic of two partitions whose feed order differs from the order of production."""
    at = [dt.datetime(2024, 1, 1, 0, 0, s) for s in range(9)]
    mail, typed = "parse_email", "log_transaction_form_submission"
    rows = [
        (1, "classified_transactions", 0, 5, at[3], record("a", mail, amount=2, category="late")),
        (2, "classified_transactions", 1, 0, at[1], record("a", mail, amount=1, category="first")),
        (3, "classified_transactions", 1, 1, at[2], record("b", typed, amount="3.50")),
        (4, "classified_transactions", 0, 6, at[4], record("b", typed, description="later")),
        (5, "classified_transactions", 0, 7, at[5], record("c", typed, amount="many")),
        (6, "classified_transactions", 0, 8, at[5], '{"cut'),
        # One record fetched twice: the one produced last counts.
        (7, "classified_transactions", 1, 2, at[6], record("d", typed, category="new")),
        (8, "classified_transactions", 1, 2, at[5], record("d", typed, category="old")),
        (9, "transactions", 0, 9, at[6], record("e", mail)),
        (10, "classified_transactions", 1, 3, at[6], record("kept", mail, amount=8)),
    ]
    put(spark, scratch, "transaction_feed", rows, FEED)
    put(spark, scratch, "ledger", [("kept", None, None, 7.0, *[None] * 6)], LEDGER_DDL)
    return scratch, rows


FIRST_RUN = {
    (0, 5, "a", "failed to insert duplicate record"), (1, 0, "a", "inserted"), (1, 1, "b", "inserted"), (0, 6, "b", "updated"),
    (0, 7, "c", "rejected"), (0, 8, None, "rejected"), (1, 2, "d", "inserted"), (1, 3, "kept", "failed to insert duplicate record"),
}


LABELS = ["Food", "Travel"]


def training_tables(spark, folder, labelled, reviewed):
    put(spark, folder, "labelled_descriptions", labelled, "description string, category string")
    rows = [
        (f"r{i}", None, None, None, None, text, None, category, None, "process_transaction_categorization_form_submission")
        for i, (text, category) in enumerate(reviewed)
    ]
    put(spark, folder, "ledger", [*rows, ("mail", *[None] * 4, "noodle", None, "Travel", None, "parse_email")], LEDGER_DDL)


@pytest.mark.parametrize(
    "labelled, reviewed, better",
    [
        # The present model has never seen these words, and reviews teach them.
        ([("bread", "Food"), ("train", "Travel")] * 5, [("noodle shop", "Food"), ("ferry ride", "Travel")] * 60, True),
        # It already knows all of them.
        ([("noodle", "Food"), ("ferry", "Travel")] * 50, [("noodle", "Food"), ("ferry", "Travel")] * 60, False),
        # Most reviews are wrong about a word it knows; the candidate believes them.
        ([("noodle", "Food"), ("ferry", "Travel")] * 3, None, False),
    ],
)
def test_retraining_takes_force_only_when_better(spark, scratch, labelled, reviewed, better):
    if reviewed is None:
        # Made up so that the rows learnt from contradict the rows tested on.
        ids = spark.createDataFrame([(f"r{i}",) for i in range(200)], "id string").select("id", (F.pmod(MD.row_hash(1, "id"), F.lit(5)) == 0).alias("held_out"))
        held_out = {r.id: r.held_out for r in ids.collect()}
        reviewed = [("noodle", "Food" if held_out[f"r{i}"] else "Travel") for i in range(200)]
    training_tables(spark, scratch, labelled, reviewed)
    models = f"{scratch}/models"
    present = PM.publish_model(MD.fit_text_model(PM._labelled(spark, scratch)), models)
    row = PM.retrain_if_better(spark, scratch, models).first()
    assert row.published == better == (row.candidate_accuracy > row.current_accuracy)
    assert row.model_version == PM.latest_model_version(models) and (row.model_version == present) != better
    assert abs(row.test_rows - len(reviewed) / 5) <= 3 * len(reviewed) ** 0.5
    if better:
        assert row.candidate_accuracy == 1


def test_retraining_without_reviews_keeps_the_model(spark, scratch):
    training_tables(spark, scratch, [("bread", "Food"), ("train", "Travel")], [])
    row = PM.retrain_if_better(spark, scratch).first()
    assert tuple(row)[:4] == (0, None, None, False) and row.model_version
