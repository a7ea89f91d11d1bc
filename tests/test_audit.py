"""Lost and doubled transactions and missing reviews, on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from billfold.config import LEDGER_DDL
from billfold.operators import audit

LEDGER_ROW = ["id", "message_id", "transaction_type", "amount", "transaction_date"]


def ledger_of(spark, rows, **more):
    """A ledger with the given first five columns; the others are null unless given."""
    filled = [(*row, *[more.get(c) for c in ("description", "category_ml", "category", "updated_at", "pipeline_source")]) for row in rows]
    return spark.createDataFrame(filled, LEDGER_DDL)


def test_double_logged_equals_a_double_loop(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        date = dt.datetime(2024, 3, 1) + dt.timedelta(days=rng.randrange(40), hours=rng.choice([0, 13]))
        amount = rng.choice([5.0, 5.0, 5.0, 7.25, -0.0, 0.0, float("nan"), None, 1e300])
        rows.append((f"id{i:03d}", rng.choice([None, f"m{i}"]), rng.choice(["credit", "credit", "debit", None]), amount,
                     rng.choice([date, date, date, None])))
    want = {}
    for i, message, kind, amount, date in rows:
        if message is None and None not in (kind, amount, date):
            near = sorted(
                (abs((date.date() - other[4].date()).days), other[0]) for other in rows
                if other[1] is not None and other[2] == kind and other[3] == amount and other[4] is not None
                and abs((date.date() - other[4].date()).days) <= 3
            )
            if near:
                want[i] = (near[0][1], near[0][0], len(near))
    got = audit.double_logged_transactions(ledger_of(spark, rows)).collect()
    assert {r.id: (r.mail_id, r.days_apart, r.matches) for r in got} == want and len(got) == len(want) > 50


def test_double_logged_literal_cases(spark):
    day = dt.datetime(2024, 5, 10)
    rows = [
        ("typed", None, "credit", 9.5, day),
        ("before", "m1", "credit", 9.5, day - dt.timedelta(days=2)),
        ("after", "m2", "credit", 9.5, day + dt.timedelta(days=2)),
        ("far", "m3", "credit", 9.5, day + dt.timedelta(days=4)),
        ("alone", None, "credit", 9.5, day + dt.timedelta(days=30)),
    ]
    ledger = ledger_of(spark, rows)
    assert [tuple(r) for r in audit.double_logged_transactions(ledger).collect()] == [("typed", "after", 2, 2)]
    assert audit.double_logged_transactions(ledger, days=1).count() == 0
    assert [tuple(r) for r in audit.double_logged_transactions(ledger, days=4).collect()] == [("typed", "after", 2, 3)]
    assert audit.double_logged_transactions(ledger.limit(0)).count() == 0


def test_lost_transactions_report_the_furthest_stage(spark):
    mail = spark.createDataFrame([("only mail",), ("only mail",), ("sent",), ("stored",), (None,)], "id string")
    topics = spark.createDataFrame(
        [("sent", "transactions", 5), ("sent", "transactions", 9), ("classified", "transactions", 7),
         ("classified", "classified_transactions", 3), ("skipped a stage", "classified_transactions", 4),
         ("stored", "classified_transactions", 8), ("elsewhere", "another topic", 1), ("Stored", "transactions", 2)],
        "id string, topic string, seq bigint",
    )
    ledger = spark.createDataFrame([("stored",), ("never seen",)], "id string")
    got = {tuple(r) for r in audit.lost_transactions(mail, topics, ledger).collect()}
    assert got == {
        ("only mail", "mail", None), ("sent", "transactions", 9), ("classified", "classified_transactions", 3),
        ("skipped a stage", "classified_transactions", 4), ("Stored", "transactions", 2),
    }
    assert audit.lost_transactions(mail.limit(0), topics.limit(0), ledger).count() == 0


def test_missed_reviews_are_asked_for_once(spark):
    ledger = ledger_of(
        spark, [("asked", "m1", "credit", 1.0, None), ("forgotten", "m2", "credit", 12.5, dt.datetime(2024, 3, 8))],
        pipeline_source="parse_email", description="CAFÉ", category_ml=None,
    ).unionByName(ledger_of(spark, [("typed", None, "credit", 2.0, None)], pipeline_source="log_transaction_form_submission"))
    form = "application/vnd.google-apps.form"
    forms = spark.createDataFrame(
        [(form, 'x Record ID: "asked"; y'), (form, None), ("text/plain", 'Record ID: "forgotten"')], "mime_type string, prompt string"
    )
    found = audit.missed_review_requests(ledger, forms)
    (row,) = found.collect()
    assert (row.record_id, row["name"]) == ("forgotten", 'Categorize "CAFÉ" Transaction')
    assert 'category: "None"' in row.prompt and row.prompt.endswith(
        'Transaction Date: "March 08, 2024"; Description: "CAFÉ"; Amount: "12.5"'
    )
    more = forms.unionByName(found.select(F.lit(form).alias("mime_type"), "prompt"))
    assert audit.missed_review_requests(ledger, more).count() == 0
