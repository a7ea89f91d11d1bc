"""Whole jobs on small made-up tables, with the values they must return and write."""

import base64
import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from billfold.config import BANK_LABEL, CATEGORIES, LEDGER_DDL
from billfold.functions.ids import uuid5_dns
from billfold.plans import ledger, mail, model, review

FORM = "manual-form"
AS_OF = dt.datetime(2024, 2, 1)


def b64(text):
    return base64.urlsafe_b64encode(text.encode()).decode()


def card(amount, where):
    return b64(
        "Subject: Credit card transaction exceeds alert limit you set\r\nContent-Type: text/plain\r\n\r\n"
        f"Amount: *${amount}*\r\nDate: *March 07, 2024*\r\nWhere: *{where}*\r\n"
    )


def record(id, **more):
    return json.dumps({"id": id, "pipeline_source": "log_transaction_form_submission", **more})


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of tables; every message, entry and record in them is made up."""
    folder = tempfile.mkdtemp(prefix="billfold-jobs-")

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    labels = ["INBOX", BANK_LABEL]

    def message(mailbox, id, date, raw, hour, data=None, parts=(), label_ids=labels):
        received = [("Received", f"by mx; Thu, 7 Mar 2024 {hour:02d}:00:00 -0800 (PST)")]
        return (mailbox, id, f"t-{id}", label_ids, date, raw, (received, (data,), [((p,),) for p in parts]))

    put("mail_messages", [
        message("box", "old", 1, card("1.00", "OLD"), 1, b64("top")),
        message("box", "cursor", 2, card("2.00", "CURSOR"), 5, None, [b64("first part"), b64("second")]),
        message("box", "new", 3, card("3.50", "SHOP"), 9, b64("older copy")),
        message("box", "new", 4, card("4.50", "SHOP"), 9, b64("newer copy")),
        message("box", "cut", 5, b64("Subject: Receipt: Direct Deposit Received\r\nContent-Type: text/plain\r\n\r\nx"), 10),
        message("box", "unlabelled", 6, card("6.00", "X"), 11, None, (), ["INBOX"]),
        message("another", "new", 4, card("9.00", "ELSEWHERE"), 9),
    ], "mailbox_id string, message_id string, thread_id string, label_ids array<string>, internal_date bigint, raw string, "
       "payload struct<headers:array<struct<name:string,value:string>>,body:struct<data:string>,"
       "parts:array<struct<body:struct<data:string>>>>")
    put("message_cursors", [("c1", "cursor", AS_OF, "box")], "id string, message_id string, updated_at timestamp, mailbox_id string")
    put("history_cursors", [("h1", "10", AS_OF, "box")], "id string, history_id string, updated_at timestamp, mailbox_id string")
    put("mail_history", [("box", None, [("9", [(("old", "t", labels),)]), ("11", [(("new", "t", labels),), (("cursor", "t", []),)])], None, "12")],
        "mailbox_id string, page_token string, history array<struct<id:string,messagesAdded:array<struct<message:struct<"
        "id:string,threadId:string,labelIds:array<string>>>>>>, nextPageToken string, historyId string")
    put("transaction_feed", [
        (1, "classified_transactions", record("typed", amount="2.50", category="Food")),
        (2, "classified_transactions", record("typed", amount="3.50")),
        (3, "transactions", record("bread", description="bread", category="")),
        (4, "transactions", record("train", description="train", category="Food")),
    ], "seq bigint, topic string, value string")
    put("ledger", [
        ("stored", None, "credit", 12.5, dt.datetime(2024, 3, 8), "bread", None, "Food", AS_OF, "parse_email"),
        ("other", None, "credit", 0.25, dt.datetime(2024, 3, 9), "train", "Food", "Travel", AS_OF, None),
        ("unknown", None, "debit", None, None, None, None, "Groceries", None, None),
    ], LEDGER_DDL)
    fields = ["transaction_type", "amount", "transaction_date", "category", "description"]
    put("form_questions", [(FORM, f"q{i}", field, field) for i, field in enumerate(fields)],
        "form_id string, question_id string, field string, title string")

    def answers(*values):
        return {f"q{i}": (([(v,)],),) for i, v in enumerate(values)}

    put("form_responses", [
        (FORM, "r1", "2024-01-05T00:00:00Z", answers("credit", "$5.00", "2024-01-04", "Food", "lunch")),
        (FORM, "r2", "2024-01-06T00:00:00Z", answers("credit", "6.00")),
    ], "form_id string, response_id string, lastSubmittedTime string, "
       "answers map<string,struct<textAnswers:struct<answers:array<struct<value:string>>>>>")
    body = json.dumps({"message": {"attributes": {"formId": FORM}}})
    put("push_envelopes", [("d1", "log_transaction_form_submission", AS_OF, body)],
        "delivery_id string, endpoint string, received_at timestamp, body string")
    put("labelled_descriptions", [("bread", "Food"), ("train", "Travel")] * 20 + [("x", None)], "description string, category string")
    return folder


@pytest.fixture(scope="module")
def transaction_id(spark):
    ids = spark.createDataFrame([(n,) for n in ("old", "cursor", "new", "unlabelled", f"{FORM}:r1")], "n string")
    return {r.n: r.id for r in ids.select("n", uuid5_dns(F.col("n")).alias("id")).collect()}


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def topic(spark, path):
    return [json.loads(r.value) for r in spark.read.text(path).collect()]


def test_bodies_and_full_messages_of_the_change_log(spark, tables):
    bodies = {(r.mailbox_id, r.message_id): r.body for r in mail.payload_bodies(spark, tables).collect()}
    assert bodies == {("box", "old"): "top", ("box", "cursor"): "first part", ("box", "new"): "newer copy", ("box", "cut"): None,
                      ("box", "unlabelled"): None, ("another", "new"): None}
    assert rows(mail.attach_messages(spark, tables), "mailbox_id", "message_id", "thread_id", "raw") == [
        ("box", "new", "t-new", card("4.50", "SHOP"))]
    assert rows(mail.mailbox_history_fetch(spark, tables), "mailbox_id", "message_id", "body") == [("box", "new", "newer copy")]


def test_ingest_writes_records_quarantine_and_cursor(spark, tables, transaction_id, scratch):
    got = mail.ingest_mail_alerts(spark, tables, out_dir=scratch)
    want = [("another", "new", 9.0, "ELSEWHERE"), ("box", "cursor", 2.0, "CURSOR"), ("box", "new", 4.5, "SHOP")]
    assert rows(got, "mailbox_id", "message_id", "amount", "description") == want
    sent = topic(spark, f"{scratch}/transactions")
    assert sorted((r["mailbox_id"], r["message_id"], r["amount"], r["description"]) for r in sent) == want
    assert {r["id"] for r in sent} == {transaction_id["cursor"], transaction_id["new"]}
    assert rows(spark.read.parquet(f"{scratch}/quarantine"), "message_id", "reason") == [("cut", "missing field")]
    appended = spark.read.parquet(f"{scratch}/message_cursors").where("id != 'c1'")
    assert rows(appended, "mailbox_id", "message_id", "updated_at") == [("another", "new", AS_OF), ("box", "cut", AS_OF)]


def test_mail_is_inserted_into_the_ledger_once_per_id(spark, tables, transaction_id):
    merged = {r.id: r for r in mail.mail_to_ledger(spark, tables).collect()}
    assert merged.keys() == {"stored", "other", "unknown", *(transaction_id[n] for n in ("old", "cursor", "new", "unlabelled"))}
    new = merged[transaction_id["new"]]  # of two mailboxes with this message the first in order wins
    assert (new.amount, new.description, new.category, new.transaction_date) == (9.0, "ELSEWHERE", None, dt.datetime(2024, 3, 7))
    assert merged["stored"].amount == 12.5


def test_ledger_records_history_and_sql(spark, tables):
    written = {r.id: json.loads(r.value) for r in ledger.write_transaction_records(spark, tables).collect()}
    assert written["stored"] == {
        "id": "stored", "message_id": None, "transaction_type": "credit", "amount": 12.5, "transaction_date": "2024-03-08 00:00:00",
        "description": "bread", "category_ml": None, "category": "Food", "updated_at": "2024-02-01 00:00:00", "pipeline_source": "parse_email"}
    assert written["unknown"]["amount"] is None and len(written) == 3
    for position, amounts in {0: [], 1: [2.5], 2: [3.5]}.items():
        got = ledger.ledger_as_of_seq(spark, tables, position)
        assert [r.amount for r in got.where("id = 'typed'").collect()] == amounts and got.count() == 3 + len(amounts)
    assert {(r.category, r.n, float(r.total)) for r in ledger.query_ledger_sql(spark, tables).collect()} == {
        ("Food", 1, 12.5), ("Travel", 1, 0.25)}
    asked = ledger.query_ledger_sql(spark, tables, "SELECT count(*) n FROM message_cursors JOIN history_cursors USING (mailbox_id)")
    assert asked.first().n == 1


def test_manual_entries_are_published_and_combined(spark, tables, transaction_id, scratch):
    got = review.log_manual_entries(spark, tables, out_dir=scratch)
    want = (transaction_id[f"{FORM}:r1"], "credit", "$5.00", "2024-01-04", "Food", "lunch")
    assert rows(got, "id", "transaction_type", "amount", "transaction_date", "category", "description") == [want]
    (sent,) = topic(spark, f"{scratch}/transactions")
    assert (sent["id"], sent["amount"], sent["message_id"]) == (want[0], "$5.00", None)
    assert rows(spark.read.parquet(f"{scratch}/quarantine"), "response_id") == [("r2",)]
    both = review.combine_sources(spark, tables)
    assert rows(both.where("mailbox_id is null"), "id", "amount_text", "category") == [(want[0], "$5.00", "Food")]
    assert rows(both.where("mailbox_id = 'box'"), "message_id", "amount_text", "category") == [
        ("cursor", "2.00", None), ("new", "4.50", None), ("old", "1.00", None), ("unlabelled", "6.00", None)]


def test_models_predict_report_and_publish(spark, tables, scratch):
    assert rows(model.predict_categories(spark, tables).where("id != 'unknown'"), "id", "category_ml") == [("other", "Travel"), ("stored", "Food")]
    report = rows(model.prediction_report(spark, tables), "description", "actual", "predicted")
    assert len(report) == 8 and set(report) <= {("bread", "Food", "Food"), ("train", "Travel", "Travel")}
    row = model.retrain_classifier(spark, tables, f"{scratch}/models").first()
    assert tuple(row) == (2, 1, model.latest_model_version(f"{scratch}/models"), CATEGORIES)
    scored = model.score_with_supplied_model(spark, tables)
    assert rows(scored.where("description is not null"), "seq", "id", "category_ml") == [(3, "bread", "Food"), (4, "train", "Travel")]
    shouted = model.score_with_supplied_model(spark, tables, lambda texts: texts.str.upper())
    assert rows(shouted.where("seq > 2"), "category_ml") == [("BREAD",), ("TRAIN",)]


def test_classified_records_and_events_are_published(spark, tables, scratch):
    got = model.classify_transactions(spark, tables, out_dir=scratch)
    assert rows(got, "seq", "id", "category_ml", "category") == [(3, "bread", "Food", "Food"), (4, "train", "Travel", "Food")]
    assert {r.model_version for r in got.collect()} == {model.latest_model_version(f"{scratch}/models")}
    sent = {r["id"]: (r["category_ml"], r["category"], r["amount"]) for r in topic(spark, f"{scratch}/classified_transactions")}
    assert sent == {"bread": ("Food", "Food", None), "train": ("Travel", "Food", None)}
    events = topic(spark, f"{scratch}/classification_events")
    assert sorted(map(str, events)) == sorted(map(str, [{"transaction_id": "bread", "category": "Food"}, {"transaction_id": "train", "category": "Travel"}]))
