"""Live totals equal those of a batch run, whatever the order and the restarts."""

import os

import pytest
from pyspark.sql import functions as F

from billfold.config import LEDGER_COLUMNS
from billfold.operators import merge
from billfold.operators import review as R
from billfold.plans import ledger as L
from billfold.plans import review as PR
from billfold.streaming import dashboard


def in_order(rows):
    return sorted(((*r[:3], round(r[3], 6), round(r[4], 6), *r[5:]) for r in map(tuple, rows)), key=str)


def batch_totals(spark, folder):
    """The same totals from the merged ledger, without any state."""
    _, merged = merge.apply_changes(L._ledger(spark, folder), L._changes(spark, folder))
    winners = PR._winners(spark, folder)
    _, merged = merge.update_records(merged.select(*LEDGER_COLUMNS), R.correction_changes(winners))
    rows = merged.join(winners.select(F.col("record_id").alias("id"), F.lit(True).alias("won")), "id", "left").collect()
    totals = {}
    for r in rows:
        t = totals.setdefault((r.transaction_date and r.transaction_date.date(), r.category), [0, 0.0, 0.0, 0, 0])
        t[0] += 1
        if r.amount is not None and r.amount == r.amount:
            t[1] += r.amount * (r.transaction_type == "credit")
            t[2] += r.amount * (r.transaction_type == "debit")
        t[3] += bool(r.won and r.category_ml is not None)
        t[4] += bool(r.won and r.category_ml is not None and r.category == r.category_ml)
    return in_order((*k, *v) for k, v in totals.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_equal_a_batch_run_across_restarts(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    forms = spark.read.parquet(f"{folder}/review_forms.parquet")
    tables = ["form_responses", "transaction_feed", "ledger"]
    for table in tables:  # dealt into files by content, so that neither time nor seq orders them
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        rows.repartition(2, rows.columns[1]).write.parquet(f"{scratch}/later/{table}")
        os.makedirs(f"{scratch}/{table}")
    work = f"{scratch}/work"

    def run():
        paths = [f"{scratch}/{t}" for t in reversed(tables)]
        return dashboard.live_dashboard(spark, *paths, forms, work, max_files_per_trigger=1)

    spark.read.parquet(f"{folder}/ledger.parquet").limit(0).write.mode("append").parquet(f"{scratch}/ledger")
    spark.read.parquet(f"{folder}/transaction_feed.parquet").limit(0).write.mode("append").parquet(f"{scratch}/transaction_feed")
    for table in tables:  # users' answers first, the stored ledger last
        for name in os.listdir(f"{scratch}/later/{table}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/later/{table}/{name}", f"{scratch}/{table}/{name}")
        got = run()
    want = batch_totals(spark, folder)
    assert in_order(got.collect()) == want
    commits = f"{work}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the run had died after writing, before committing
        os.remove(f"{commits}/{name}")
    assert in_order(run().collect()) == want
    assert sum(r[2] for r in want) == sum(r.transactions for r in run().collect())


def test_a_changed_row_leaves_its_old_totals():
    held = {"stored": None, "first": None, "later": {}, "answers": {}}

    def row(kind, **event):
        dashboard._add(held, kind, event)
        return dashboard._row(held)

    every = ["amount", "category", "category_ml", "transaction_date", "transaction_type"]
    values = {"transaction_date": "2024-01-02", "category": "Food", "category_ml": "Food", "transaction_type": "credit", "amount": "2.5"}
    answer = {"form_id": "f", "response_id": "r"}
    assert row("answer", at="5", **answer) is None  # an empty answer corrects nothing
    assert row("change", seq=4, insert=True, present=every, values=values) == ("2024-01-02", "Food", "credit", "2.5", False, False)
    # A replayed insert is refused, and an earlier update takes the place of the insert.
    assert row("change", seq=6, insert=True, present=every, values=values | {"amount": "9"})[3] == "2.5"
    late = row("change", seq=3, insert=False, present=["amount", "transaction_type"], values={"transaction_type": "debit"})
    assert late == (None, None, "debit", None, False, False)
    assert row("stored", values=values) == ("2024-01-02", "Food", "debit", None, False, False)
    assert row("answer", at="6", answer="Food", **answer)[4:] == (True, True)
    assert row("answer", at="4", answer="Travel", **answer)[1] == "Food"
    assert row("answer", at="6", answer="Travel", form_id="g", response_id="a")[1:] == ("Travel", "debit", None, True, False)
