"""Review forms, notifications, manual entries and corrections."""

import base64
import datetime
import email
import uuid

from pyspark.sql import functions as F

from billfold.config import REVIEW_OPTIONS
from billfold.operators import review as R
from billfold.plans import review as PR

CHANGE_DDL = ("seq BIGINT, id STRING, message_id STRING, transaction_type STRING, amount DOUBLE, "
              "transaction_date TIMESTAMP, description STRING, category_ml STRING, category STRING, "
              "updated_at TIMESTAMP, pipeline_source STRING, status STRING")


def test_prompt_and_email_text(spark):
    rows = [
        (1, "r1", "m1", "credit", 1000.0, datetime.datetime(2024, 3, 7), "CAFÉ  \"X\"", "Food", None, None,
         "parse_email", "inserted"),
        (2, "r2", "m2", "debit", 7.9, None, None, None, None, None, "parse_email", "inserted"),
        (3, "r3", "m3", "credit", 4.99, None, "D", "Food", None, None, "parse_email", "failed to insert duplicate record"),
        (4, "r4", None, "credit", 4.99, None, "D", "Food", None, None, "log_transaction_form_submission", "inserted"),
    ]
    outcomes = spark.createDataFrame(rows, CHANGE_DDL)
    reqs = {r.record_id: r for r in R.review_requests(outcomes).collect()}
    assert set(reqs) == {"r1", "r2"}
    assert reqs["r1"].name == 'Categorize "CAFÉ  "X"" Transaction'
    assert reqs["r1"].prompt == (
        'A transaction was recorded with the following details. It was automatically assigned to the following '
        'category: "Food". If this is inaccurate, please assign an appropriate category.\t'
        'Record ID: "r1"; Message ID: "m1"; Transaction Type: "credit"; Transaction Date: "March 07, 2024"; '
        'Description: "CAFÉ  "X""; Amount: "1000.0"'
    )
    assert reqs["r2"].prompt.endswith('Transaction Date: "None"; Description: "None"; Amount: "7.9"')
    assert '"None"' in reqs["r2"].prompt.split("\t")[0]
    assert reqs["r1"].options == REVIEW_OPTIONS
    mails = {r.form_id: r for r in R.review_emails(R.review_requests(outcomes), "a@x.example", "b@x.example",
                                                   "https://forms.example/{}/view").collect()}
    m = mails[reqs["r1"].form_id]
    assert m.text == ('The transaction "CAFÉ  "X"" was automatically categorized as "Food".\n\n'
                      'If this is inaccurate, please visit the following link to reassign the appropriate category: \n'
                      f'https://forms.example/{reqs["r1"].form_id}/view')
    parsed = email.message_from_bytes(base64.urlsafe_b64decode(m.raw))
    assert str(email.header.make_header(email.header.decode_header(parsed["subject"]))) == reqs["r1"].name
    assert parsed["to"] == "b@x.example" and parsed["from"] == "a@x.example"
    assert parsed.get_payload(decode=True).decode("utf-8") == m.text


def test_latest_responses_compare_text(spark):
    rows = [("f", "a", "2024-01-01T10:00:05.615Z"), ("f", "b", "2024-01-01T10:00:05Z"),
            ("g", "c", "2024-01-02T00:00:00Z"), ("g", "d", "2024-01-02T00:00:00Z")]
    df = spark.createDataFrame(rows, "form_id STRING, response_id STRING, lastSubmittedTime STRING").withColumn(
        "answers", F.create_map().cast("map<string,struct<textAnswers:struct<answers:array<struct<value:string>>>>>"))
    got = {r.form_id: r for r in R.latest_responses(df).collect()}
    assert got["f"].response_id == "b" and got["g"].response_id == "d"
    assert got["f"].submitted_at == datetime.datetime(2024, 1, 1, 10, 0, 5)


def _first(answers, qid):
    a = (answers or {}).get(qid)
    vals = ((a or {}).get("textAnswers") or {}).get("answers") or []
    return vals[0]["value"] if vals else None


def test_manual_transactions_match_model(spark, sf01):
    qs = spark.read.parquet(f"{sf01}/form_questions.parquet").collect()
    qmap = {}
    for q in qs:
        qmap.setdefault(q.form_id, {})[q.field] = q.question_id
    responses = [r.asDict(recursive=True) for r in spark.read.parquet(f"{sf01}/form_responses.parquet").collect()]
    best = {}
    for r in responses:
        if r["form_id"] in qmap:
            k = (r["form_id"], r["response_id"])
            if k not in best or r["lastSubmittedTime"] > best[k]["lastSubmittedTime"]:
                best[k] = r
    got = {r.id: r for r in PR.manual_transactions(spark, sf01).collect()}
    assert len(got) == len(best)
    for (form, rid), r in best.items():
        g = got[str(uuid.uuid5(uuid.NAMESPACE_DNS, f"{form}:{rid}"))]
        fields = {f: _first(r["answers"], q) for f, q in qmap[form].items()}
        assert {f: getattr(g, f) for f in fields} == fields
        assert g.complete == all(v is not None for v in fields.values())


def test_corrections_and_feedback(spark, sf01):
    winners = {r.id: r for r in PR.apply_category_corrections(spark, sf01).collect()}
    corr = PR.resolve_corrections(spark, sf01).where("record_id is not null and category is not null").collect()
    best = {}
    for c in corr:
        if c.record_id not in best or (c.lastSubmittedTime, c.form_id) > (best[c.record_id].lastSubmittedTime,
                                                                          best[c.record_id].form_id):
            best[c.record_id] = c
    assert set(winners) == set(best)
    stored = {r.id: r for r in spark.read.parquet(f"{sf01}/ledger.parquet").collect()}
    for rid, c in best.items():
        assert winners[rid].category == c.category
        assert winners[rid].pipeline_source == "process_transaction_categorization_form_submission"
        if rid in stored:
            assert winners[rid].category_ml == stored[rid].category_ml
            assert winners[rid].updated_at == stored[rid].updated_at
    acc = {r.category_ml: r for r in PR.feedback_accuracy(spark, sf01).collect()}
    reviewed = [(stored[r].category_ml, c.category) for r, c in best.items() if r in stored and stored[r].category_ml]
    assert acc[None].reviewed == len(reviewed)
    assert acc[None].kept == sum(a == b for a, b in reviewed)
    conf = {(r.category_ml, r.category): r.n for r in PR.feedback_confusion(spark, sf01).collect()}
    assert sum(conf.values()) == len(reviewed)
